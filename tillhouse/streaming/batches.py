"""Helpers for reading streams and applying micro-batches to tables exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.feeds import schema_of
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Table
from tillhouse.sources.upkeep import tidy
from tillhouse.sources.warehouse import Warehouse

_BATCHES_BETWEEN_FOLDS = 30


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder, oldest first, using a source table's schema."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> Location:
    return warehouse.root / "checkpoints" / name


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and a label that is stable across replays.

    ``output_tables`` are the tables the handler writes to. Before each batch, any writes that an
    interrupted attempt made to them under its label are rolled back, then they are compacted if
    needed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        for table in output_tables:
            table.discard(label)
            tidy(table)
        with scratch_scope():
            batch_handler(batch_df, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=get_checkpoint_folder(warehouse, name).uri)
    )


class RunningTotals(NamedTuple):
    """Totals per key, before and after the current batch."""

    before: DataFrame
    after: DataFrame


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*sums)


def update_running_totals(
    table: Table, batch_df: DataFrame, keys: Sequence[str], label: str
) -> RunningTotals:
    """Add a batch to the running totals in ``table``, summing all non-key columns by ``keys``.

    Each batch appends only its partial sums, which are periodically re-aggregated. Write volume
    therefore scales with the batch size, not with the number of keys seen so far.
    """
    batch_totals_df = _sum_by_keys(batch_df, keys)
    table.create(batch_totals_df.schema)
    table.discard(label)
    if len(table.parts) > _BATCHES_BETWEEN_FOLDS:
        table.replace(_sum_by_keys(table.read(), keys))
    previous_df = table.read()
    table.append(batch_totals_df, label)
    return RunningTotals(
        _sum_by_keys(previous_df, keys), _sum_by_keys(table.read(), keys)
    )
