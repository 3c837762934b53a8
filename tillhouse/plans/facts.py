"""Raw to curated: load the orders, order lines and payments fact tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import time_literal
from tillhouse.layout import FACTS, LOAD_FACTS, ORDERS, Source
from tillhouse.operators.frames import require_columns, cast_columns
from tillhouse.operators.merge import get_new_rows
from tillhouse.plans.curated import (
    get_or_create_curated_table,
    merge_into,
    read_new_raw_rows,
    read_raw_inputs,
)
from tillhouse.plans.lineage import BatchStamp, source_order_columns
from tillhouse.plans.run import LoadRun, StepRun
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

ORDERS_WITHOUT_ID = "orders_without_id"
ARRIVAL_ORDER = ("arrived_at", "row_no")

_MAX_SEPARATE_WRITES = 8


def cast_fact_rows(
    raw_df: DataFrame, source: Source, time_format: str | None = None
) -> DataFrame:
    """Cast raw rows to the source's declared types. An unparseable value fails the job."""
    raw_df = require_columns(raw_df, source.required)
    return cast_columns(raw_df, source.columns, strict=True, time_format=time_format)


def load_facts(
    run: LoadRun, raw_feeds: Feeds | None = None, time_format: str | None = None
) -> None:
    """Rebuild the three fact tables, keeping every row. Dates are ISO unless a format is given."""

    def load_table(source: Source, raw_df: DataFrame) -> int:
        facts = step.stamp.curated(cast_fact_rows(raw_df, source, time_format))
        return run.warehouse.curated[source.curated].replace(facts)

    with run.step(LOAD_FACTS) as step:
        step.store(
            partial(load_table, *item)
            for item in read_raw_inputs(run.warehouse, FACTS, raw_feeds).items()
        )


def quarantine_orders_without_id(
    warehouse: Warehouse, orders: DataFrame, label: str
) -> int:
    """Quarantine orders with a null id, which cannot be matched. A retry reuses ``label``."""
    table = warehouse.quarantine[ORDERS_WITHOUT_ID]
    return table.append(orders.filter(F.col(ORDERS.key).isNull()), label)


def append_new_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    stamp: BatchStamp,
    order_by: Sequence[str] = ("row_no",),
) -> int:
    """Append the first row for each new order id. Existing rows are not rewritten."""
    table = get_or_create_curated_table(warehouse, ORDERS)
    new_orders = get_new_rows(orders, table.read(), ORDERS.key, order_by)
    # Sort by order id so that the next batch's id lookup can skip most data pages.
    return table.append(stamp.curated(new_orders).sortWithinPartitions(ORDERS.key))


def merge_order_corrections(
    warehouse: Warehouse, orders: DataFrame, stamp: BatchStamp
) -> int:
    """Upsert the latest row for each order id, by arrival order."""
    return merge_into(warehouse, ORDERS, stamp.curated(orders), ARRIVAL_ORDER)


def _delete_reprocessed_rows(table: Table, step: StepRun) -> None:
    """Delete the earlier output of raw rows that are being reprocessed after a watermark rewind."""
    table.discard(step.label)
    is_reprocessed = F.col("ingestion_timestamp") > time_literal(step.since)
    has_raw_lineage = "ingestion_timestamp" in table.schema.names
    if (
        has_raw_lineage
        and not table.read_since(step.since).filter(is_reprocessed).isEmpty()
    ):
        table.replace_where(is_reprocessed)


def _append_all(
    warehouse: Warehouse, source: Source, raw_df: DataFrame, step: StepRun
) -> int:
    """Append all new raw rows, with one write per extraction batch unless there are too many.

    Separate writes allow a batch to be rolled back without rewriting the others.
    """
    table = get_or_create_curated_table(warehouse, source)
    _delete_reprocessed_rows(table, step)
    is_new = F.col("ingestion_timestamp") > time_literal(step.since)
    batches = [
        df.filter(is_new) for df in warehouse.raw[source.name].appends_since(step.since)
    ]
    if len(batches) > _MAX_SEPARATE_WRITES:
        batches = [raw_df]
    *earlier_batches, last_batch = (
        step.stamp.curated(cast_fact_rows(df, source)) for df in batches
    )
    return sum(map(table.append, earlier_batches)) + table.append(
        last_batch, step.label
    )


def append_facts(run: LoadRun) -> None:
    """Append new raw rows to the fact tables: orders with new ids, and all lines and payments."""
    warehouse = run.warehouse

    def append_source(source: Source) -> int:
        table = get_or_create_curated_table(warehouse, source)
        raw_df = read_new_raw_rows(warehouse, step, source.name)
        if raw_df is None:
            return 0
        if source is not ORDERS:
            return _append_all(warehouse, source, raw_df, step)
        orders = cast_fact_rows(raw_df, source)
        quarantine_orders_without_id(warehouse, orders, step.label)
        return append_new_orders(
            warehouse, orders, step.stamp, source_order_columns(orders)
        )

    with run.step(LOAD_FACTS) as step:
        step.store(partial(append_source, source) for source in FACTS)
