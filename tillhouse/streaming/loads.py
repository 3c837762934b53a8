"""Streaming loads into the raw and curated zones: landing files, new orders and dimension edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.layout import EXTRACT, ORDERS, WATCH, Source
from tillhouse.plans.dimensions import merge_edits
from tillhouse.plans.facts import (
    ARRIVAL_ORDER,
    ORDERS_WITHOUT_ID,
    append_new_orders,
    quarantine_orders_without_id,
)
from tillhouse.plans.intake import Checks, FileIngestion
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.run import LoadRun
from tillhouse.sources.landing import Rename, read_landing_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_stream


def start_file_ingestion(
    warehouse: Warehouse,
    landing_folder: str,
    every: str | None = None,
    renames: Sequence[Rename] = (),
    checks: Checks = Checks.LINES,
) -> StreamingQuery:
    """Ingest new files from a landing folder into the raw zone, skipping any already loaded.

    Each batch is logged. The next load propagates its rows to the curated and gold zones.
    """

    def ingest_batch(lines_df: DataFrame, label: str) -> None:
        with LoadRun(warehouse).step(EXTRACT, watermark_of=WATCH) as step:
            FileIngestion(warehouse, label, checks, renames).store(step, lines_df)

    lines_df = read_landing_lines(warehouse.spark.readStream, landing_folder)
    return start_stream(warehouse, "file_ingestion", lines_df, ingest_batch, every)


def start_new_orders(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first row per order id to the fact table, and quarantine rows without an id.

    Orders are deduplicated against the fact table itself, so the stream needs no unbounded state.
    Duplicates are dropped however late they arrive, even if a batch load wrote the original.
    """

    def append_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_orders_without_id(warehouse, batch_df, label)
        append_new_orders(warehouse, batch_df, BatchStamp(), ARRIVAL_ORDER)

    output_tables = (
        warehouse.curated[ORDERS.curated],
        warehouse.quarantine[ORDERS_WITHOUT_ID],
    )
    return start_stream(
        warehouse, "new_orders", orders, append_batch, every, output_tables
    )


def start_edit_merge(
    warehouse: Warehouse, edits: DataFrame, source: Source, every: str | None = None
) -> StreamingQuery:
    """Merge edits into their dimension table. A late-arriving edit never overwrites a newer one."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        merge_edits(warehouse, source, batch_df, BatchStamp())

    dimension_table = warehouse.curated[source.curated]
    return start_stream(
        warehouse, source.edits, edits, merge_batch, every, [dimension_table]
    )
