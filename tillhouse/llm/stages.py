"""Checkpointing and cleanup of intermediate results in shared storage for corpus-scale jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.location import Location
from tillhouse.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPLETION_MARKER = "finished"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each write instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_read_back(
    path: Location, build_df: Callable[[], DataFrame]
) -> DataFrame:
    with scratch_scope(), freeing_shuffles(path.spark):
        df = build_df()
        df.write.parquet(path.uri, compression="zstd")
    return path.spark.read.schema(df.schema).parquet(path.uri)


def checkpoint_stage(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build_df`` under ``spark.checkpoint.dir`` and read it back.

    The checkpoint survives executor loss. The shuffle files and scratch tables used to build it are
    deleted, so peak disk usage is that of the largest stage rather than the sum of all stages.
    """
    return _write_and_read_back(scratch_folder(spark, "stage") / "rows", build_df)


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with no scratch tables of its own. See :func:`checkpoint_stage`."""
    return checkpoint_stage(rows.sparkSession, lambda: rows)


def checkpoint_durable_stage(
    folder: Location, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`checkpoint_stage`, but persist in ``folder`` and reuse any completed result.

    Each attempt writes to a unique path, and a marker file records which attempt completed.
    """
    if not (folder / _COMPLETION_MARKER).exists():
        attempt_dir = f"rows-{uuid4().hex}"
        _write_and_read_back(folder / attempt_dir, build_df)
        folder.add_file(_COMPLETION_MARKER, attempt_dir.encode())
    return folder.spark.read.parquet(
        (folder / (folder / _COMPLETION_MARKER).read_bytes().decode()).uri
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files.

    File contents are not read.
    """
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
