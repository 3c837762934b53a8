"""Reads and writes binary shard files on shared storage from Spark tasks.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those
rows as the folder's manifest, so files from failed or duplicate attempts are never read.
"""

import re
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.stages import freeing_shuffles
from tillhouse.sources.location import Location

_MANIFEST = "manifest"


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop path to a percent-encoded Arrow URI, mapping ``s3a`` and ``s3n`` to ``s3``."""
    return quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(to_arrow_uri(uri))


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_for_seeking(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def make_shard_name(file_idx: int, suffix: str) -> str:
    """Return a shard file name unique to this task attempt. Names sort in row order."""
    return f"shard-{TaskContext.get().partitionId():07d}-{file_idx:05d}-{uuid4().hex[:12]}{suffix}"


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its full URI. Fails if it already has a committed manifest."""
    location = Location(spark, folder)
    if (location / _MANIFEST).last_name("*.parquet"):
        raise FileExistsError(f"{folder} already holds a finished set of files")
    location.make_folder()
    return location.full_uri()


def commit_manifest(manifest_df: DataFrame, folder: str) -> None:
    with freeing_shuffles(manifest_df.sparkSession):
        manifest_df.write.parquet(f"{folder}/{_MANIFEST}", mode="append")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with ``name`` replaced by the full ``path``."""
    folder = Location(spark, folder).full_uri()
    manifest_df = spark.read.parquet(f"{folder}/{_MANIFEST}")
    return manifest_df.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "*"
    ).drop("name")


def repartition_work(df: DataFrame) -> DataFrame:
    """Repartition small but expensive-to-process rows that Spark would otherwise give to one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
