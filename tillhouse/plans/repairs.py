"""Warehouse repairs: reset watermarks, reload a corrupted period, or roll back a load.

Each repair is logged under its own batch id and can be safely rerun if interrupted.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.audit.sources import (
    SourceWatermark,
    SourceWatermarkStore,
    newest_arrival,
)
from tillhouse.functions.times import time_literal
from tillhouse.layout import (
    DIMENSIONS,
    FACTS,
    ORDERS,
    RAW_TABLES,
    SOURCES,
    Source,
    Step,
)
from tillhouse.operators.dedup import distinct_ids, first_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans.curated import get_or_create_curated_table
from tillhouse.plans.dimensions import rebuild_members
from tillhouse.plans.extract import cast_to_table_schema
from tillhouse.plans.facts import cast_fact_rows
from tillhouse.plans.gold import repair_gold, get_star_if_gold_current
from tillhouse.plans.lineage import BatchStamp, source_order_columns
from tillhouse.plans.run import LoadRun
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds, arrived_within
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

REPAIR_WATERMARKS = Step("Repair_Watermarks", "Raw")
RELOAD_PERIOD = Step("Reload_Period", "Curated")
ROLLBACK_CURATED = Step("Withdraw_From_Curated", "Curated")
ROLLBACK_RAW = Step("Withdraw_From_Raw", "Raw")


def repair_watermarks(warehouse: Warehouse) -> dict[str, tuple[datetime, datetime]]:
    """Reset each source's watermark to its latest stored arrival and return (old, new) pairs."""
    watermark_store = SourceWatermarkStore(warehouse)
    table_names = [
        name for name in RAW_TABLES if "arrived_at" in warehouse.raw[name].schema.names
    ]
    old_watermarks = [
        watermark_store.marks.get(name, SourceWatermark()).watermark
        for name in table_names
    ]
    with LoadRun(warehouse).step(REPAIR_WATERMARKS):
        tasks = (partial(newest_arrival, warehouse.raw[name]) for name in table_names)
        new_watermarks = run_concurrently(warehouse.spark, tasks)
        watermark_store.save(dict(zip(table_names, new_watermarks)))
    return dict(zip(table_names, zip(old_watermarks, new_watermarks)))


def reload_period(
    warehouse: Warehouse, feeds: Feeds, after: datetime, until: datetime | None = None
) -> LoadRun:
    """Overwrite the stored facts for an arrival period with the source rows, then update gold.

    All rows are loaded, including duplicates and null ids. Omit ``until`` for an open-ended period.
    """
    run = LoadRun(warehouse)
    in_period = arrived_within(after, until)
    previous_star = get_star_if_gold_current(run)

    def reload_source(source: Source) -> int:
        raw_table = warehouse.raw[source.name]
        raw_df = materialize(
            step.stamp.raw(feeds[source.name]().filter(in_period), source.file_name)
        )
        raw_table.replace_where(in_period, cast_to_table_schema(raw_table, raw_df))
        fact_df = step.stamp.curated(cast_fact_rows(raw_df, source))
        get_or_create_curated_table(warehouse, source).replace_where(in_period, fact_df)
        return raw_df.count()

    with run.step(RELOAD_PERIOD) as step:
        # If the period starts after a watermark, the next load must not skip the rows in between.
        watermark_store = SourceWatermarkStore(warehouse)
        watermarks = {
            source.name: watermark_store.resume_point(source.name).watermark
            for source in FACTS
        }
        if lagging_watermarks := {
            name: ts for name, ts in watermarks.items() if ts < after
        }:
            watermark_store.save(lagging_watermarks, by_hand=True)
        step.store(partial(reload_source, source) for source in FACTS)
    repair_gold(run, previous_star, dict.fromkeys(FACTS, in_period))
    return run


def _roll_back_orders(
    warehouse: Warehouse, is_rolled_back: Column, stamp: BatchStamp
) -> None:
    """Replace each rolled-back order with the first remaining raw row for its id, if any."""
    table = get_or_create_curated_table(warehouse, ORDERS)
    affected_ids = materialize(
        distinct_ids(table.read().filter(is_rolled_back), ORDERS.key)
    )
    remaining_df = filter_by_keys(
        warehouse.raw[ORDERS.name].read().filter(~is_rolled_back),
        affected_ids,
        ORDERS.key,
    )
    replacement_df = first_per_key(
        cast_fact_rows(remaining_df, ORDERS),
        [ORDERS.key],
        source_order_columns(remaining_df),
    )
    table.replace_where(is_rolled_back, stamp.curated(replacement_df))


def _ingested_at(timestamps: Iterable[datetime]) -> Column:
    """Return a predicate matching rows ingested at any of the given timestamps.

    Curated rows have a later batch id than their raw rows, but the same ingestion timestamp.
    """
    return F.col("ingestion_timestamp").isin(*map(time_literal, timestamps))


def _roll_back_source(
    warehouse: Warehouse, source: Source, batch_id: str, stamp: BatchStamp
) -> dict[datetime, int]:
    """Roll back a batch in one curated table and return its raw row counts by ingestion time."""
    raw_tables = [
        warehouse.raw[name]
        for name in source.raw_tables
        if warehouse.raw[name].exists()
    ]
    if (
        not raw_tables
        or "ingestion_timestamp"
        not in get_or_create_curated_table(warehouse, source).read().columns
    ):
        return {}
    batch_df = union_by_name(
        table.read()
        .filter(F.col("batch_id") == batch_id)
        .select(source.key, "ingestion_timestamp")
        for table in raw_tables
    )
    if not (counts := dict(batch_df.groupBy("ingestion_timestamp").count().collect())):
        return {}

    is_rolled_back = _ingested_at(counts)
    if source in DIMENSIONS:
        affected_ids = materialize(distinct_ids(batch_df, source.key))
        rebuild_members(warehouse, source, affected_ids, ~is_rolled_back, stamp)
    elif source is ORDERS:
        _roll_back_orders(warehouse, is_rolled_back, stamp)
    else:
        get_or_create_curated_table(warehouse, source).replace_where(is_rolled_back)
    return counts


def roll_back_extraction(warehouse: Warehouse, batch_id: str) -> LoadRun:
    """Roll back an extraction batch as if it had never been ingested, without reading any source.

    Later loads, watermarks and the record of ingested files are preserved, so the rows are not
    loaded again. Raw rows are deleted last so that an interrupted rollback can still identify them.
    """
    run = LoadRun(warehouse)
    previous_star = get_star_if_gold_current(run)
    rollback_predicates = {}

    def roll_back(source: Source) -> int:
        if counts := _roll_back_source(warehouse, source, batch_id, step.stamp):
            rollback_predicates[source] = _ingested_at(counts)
        return sum(counts.values())

    with run.step(ROLLBACK_CURATED) as step:
        step.store(partial(roll_back, source) for source in SOURCES)
    if rolled_back_count := step.rows:
        repair_gold(run, previous_star, rollback_predicates)

    with run.step(ROLLBACK_RAW) as step:
        raw_tables = (
            warehouse.raw[name] for name in RAW_TABLES if warehouse.raw[name].exists()
        )
        in_batch = F.col("batch_id") == batch_id
        run_concurrently(
            warehouse.spark,
            (partial(table.replace_where, in_batch) for table in raw_tables),
        )
        step.rows = rolled_back_count
    return run
