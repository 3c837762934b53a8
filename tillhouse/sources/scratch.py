"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.location import Location, TemporaryFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so streaming jobs do not fill up storage."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a folder under ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    folder = TemporaryFolder(Location(spark, get_shared_folder(spark)), purpose)
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(folder.remove)
    return folder


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. Parquet also gives the optimizer accurate size
    statistics for choosing join strategies, and enables column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = (scratch_folder(spark, "stage") / "rows").uri
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
