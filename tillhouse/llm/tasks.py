"""Helpers for running Python code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 200
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE_DIR.name}-modules.zip"
    with _package_lock:
        if sc not in _contexts_with_package and _PACKAGE_DIR.is_dir():
            # Write outside any scratch scope so executors added later can still fetch the archive.
            folder = Context().run(scratch_folder, spark, "code")
            folder.add_file(archive_name, _zip_modules())
            sc.addPyFile((folder / archive_name).uri)
            _contexts_with_package.add(sc)


def make_scalar_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that converts input values to Python objects one at a time."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(compute_batch, return_type)


def map_column_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch's columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It receives and yields rows as tuples."""
    fields = DataType.fromDDL(schema)
    binary_indices = [
        i for i, field in enumerate(fields) if field.dataType.typeName() == "binary"
    ]

    def map_rows(batches: Batches) -> Iterator[Iterable]:
        buffer, estimated_bytes = [], 0
        for row in func(iter_row_tuples(batches)):
            buffer.append(row)
            estimated_bytes += _ROW_BYTES
            for i in binary_indices:
                estimated_bytes += len(row[i] or b"")
            if estimated_bytes >= _BATCH_BYTES:
                yield zip(*buffer)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield zip(*buffer)

    return map_column_batches(df, map_rows, schema)


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Iterator[pa.Table]:
    """Rebatch into tables of about ``target_rows`` rows without splitting a key across tables.

    The input must be sorted by ``key``.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows > target_rows:
            keys = pending[key].to_numpy()
            end = int(np.searchsorted(keys, keys[target_rows - 1], side="right"))
            if end == len(keys):
                break
            yield pending.slice(0, end).combine_chunks()
            pending = pending.slice(end)
    if pending is not None and pending.num_rows:
        yield pending.combine_chunks()
