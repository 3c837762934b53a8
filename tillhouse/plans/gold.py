"""Curated to gold: full rebuilds and incremental refreshes of the three reporting tables.

A refresh writes only the rows for the affected days, customers or orders. It is idempotent and
matches a full rebuild, except that unaffected rows keep their original batch stamp.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_day, time_literal, utc_now
from tillhouse.layout import (
    AGGREGATE_GOLD,
    INITIAL_WATERMARK,
    CUSTOMER_STATS,
    DAILY_SALES,
    DIMENSIONS,
    FACTS,
    GOLD_AMOUNT_COLUMNS,
    SALES_WIDE,
    SOURCES,
    Source,
)
from tillhouse.operators.dedup import distinct_ids
from tillhouse.operators.frames import select_existing, union_by_name
from tillhouse.operators.joins import (
    is_broadcastable,
    build_bloom_filter,
    lookup_join,
    build_key_range_filter,
)
from tillhouse.operators.merge import CHANGE_TYPE
from tillhouse.plans.lineage import ATTRIBUTES_CHANGED_AT, BatchStamp
from tillhouse.plans.marts import (
    WIDE_COLUMNS,
    StarSchema,
    customer_stats,
    daily_summary,
    sales_wide,
    with_join_keys,
)
from tillhouse.plans.run import LoadRun, StepRun
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse


def union_distinct_ids(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``key`` across all the DataFrames."""
    return distinct_ids(union_by_name(df.select(key) for df in dfs), key)


def publish(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a gold table with ``df`` plus lineage columns, and read it back without them."""
    table = warehouse.gold[table_name]
    table.replace(BatchStamp().gold(df))
    return table.read().select(*df.columns)


def refresh_daily_summary(
    warehouse: Warehouse, orders: DataFrame, new_orders: DataFrame, stamp: BatchStamp
) -> int:
    """Recompute the daily summary from all ``orders`` for the order dates in ``new_orders``."""
    # Safe to broadcast: there is at most one row per calendar day.
    affected_days = F.broadcast(
        new_orders.select(truncate_to_day("order_date").alias("order_date")).distinct()
    )
    rebuilt = daily_summary(orders).join(affected_days, "order_date", "left_semi")
    return warehouse.gold[DAILY_SALES].upsert(stamp.gold(rebuilt))


def add_to_daily_summary(
    warehouse: Warehouse, new_orders: DataFrame, stamp: BatchStamp
) -> int:
    """Add new curated orders to the daily totals without reading any other orders.

    Orders that have already been aggregated are skipped.
    """
    table = warehouse.gold[DAILY_SALES]
    existing = table.read()
    watermark = (
        existing.agg(F.max("aggregation_timestamp")).first()[0] or INITIAL_WATERMARK
    )
    is_unprocessed = F.col("transformation_timestamp") > time_literal(watermark)
    increments = daily_summary(new_orders.filter(is_unprocessed))
    combined = union_by_name(
        [existing.join(increments, "order_date", "left_semi"), increments]
    )
    aggregates = total("total_sales").alias("total_sales"), F.sum("total_orders").alias(
        "total_orders"
    )
    return table.upsert(
        stamp.gold(combined.groupBy("order_date", "date").agg(*aggregates))
    )


def refresh_customer_stats(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    affected_ids: DataFrame,
    stamp: BatchStamp,
) -> int:
    """Recompute statistics for the customers in ``affected_ids`` from all their orders.

    A small id set filters orders during the scan. For a large set, aggregating first shuffles less.
    """
    affected_ids = materialize(affected_ids)
    if is_broadcastable(affected_ids):
        orders = orders.join(affected_ids, "customer_id", "left_semi")
    rebuilt = customer_stats(
        orders, customers.join(affected_ids, "customer_id", "left_semi")
    )
    return warehouse.gold[CUSTOMER_STATS].revise(affected_ids, stamp.gold(rebuilt))


def refresh_sales_wide(
    warehouse: Warehouse, star: StarSchema, affected_ids: DataFrame, stamp: BatchStamp
) -> int:
    """Rebuild the wide table rows for the orders in ``affected_ids``. No other rows are written."""
    affected_ids = materialize(affected_ids)
    if affected_ids.isEmpty():
        return 0
    in_range = build_key_range_filter(affected_ids, "order_id")
    required_columns = with_join_keys(WIDE_COLUMNS)
    candidates = [
        select_existing(df, required_columns).filter(in_range) for df in star.facts
    ]

    def filter_affected(df: DataFrame) -> DataFrame:
        return materialize(lookup_join(df, affected_ids, "order_id", "left_semi"))

    if is_broadcastable(affected_ids):
        facts = run_concurrently(
            warehouse.spark, (partial(filter_affected, df) for df in candidates)
        )
    else:
        # Bloom filter false positives in lines and payments match no order, so the joins drop them.
        orders, lines, payments = map(
            build_bloom_filter(affected_ids, "order_id"), candidates
        )
        facts = [filter_affected(orders), lines, payments]
    rebuilt = sales_wide(StarSchema(star.customers, star.products, *facts))
    return warehouse.gold[SALES_WIDE].revise(affected_ids, stamp.gold(rebuilt))


def plan_rebuilds(
    warehouse: Warehouse, star: StarSchema, stamp: BatchStamp
) -> list[Callable[[], int]]:
    """Return three independent tasks that overwrite the gold tables, with the wide table first."""

    def rebuild_table(table_name: str, build: Callable[..., DataFrame], *inputs) -> int:
        return warehouse.gold[table_name].replace(stamp.gold(build(*inputs)))

    return [
        partial(rebuild_table, SALES_WIDE, sales_wide, star),
        partial(rebuild_table, DAILY_SALES, daily_summary, star.orders),
        partial(
            rebuild_table, CUSTOMER_STATS, customer_stats, star.orders, star.customers
        ),
    ]


def _find_affected_orders(
    dimension: DataFrame, facts: DataFrame, key: str, since: datetime
) -> DataFrame:
    """Return the ``facts`` whose dimension member is new or has changed wide table attributes."""
    if ATTRIBUTES_CHANGED_AT not in dimension.columns:
        return facts.limit(0)
    changed_ids = materialize(
        dimension.filter(F.col(ATTRIBUTES_CHANGED_AT) > time_literal(since)).select(key)
    )
    return (
        facts.limit(0)
        if changed_ids.isEmpty()
        else lookup_join(facts, changed_ids, key, "left_semi")
    )


def _plan_refreshes(
    warehouse: Warehouse, star: StarSchema, changes: StarSchema, step: StepRun
) -> list[Callable[[], int]]:
    def refresh_wide_table() -> int:
        customer_orders = _find_affected_orders(
            changes.customers, star.orders, "customer_id", step.since
        )
        product_lines = _find_affected_orders(
            changes.products, star.lines, "product_id", step.since
        )
        affected_ids = union_distinct_ids(
            "order_id", *changes.facts, customer_orders, product_lines
        )
        return refresh_sales_wide(warehouse, star, affected_ids, step.stamp)

    def refresh_stats_table() -> int:
        affected_ids = union_distinct_ids(
            "customer_id", changes.orders, changes.customers
        )
        return refresh_customer_stats(
            warehouse, star.orders, star.customers, affected_ids, step.stamp
        )

    return [
        refresh_wide_table,
        refresh_stats_table,
        partial(add_to_daily_summary, warehouse, changes.orders, step.stamp),
    ]


def aggregate_to_gold(run: LoadRun) -> None:
    """Rebuild the three gold tables from the stored curated zone."""
    with run.step(AGGREGATE_GOLD) as step:
        step.store(
            plan_rebuilds(
                run.warehouse, StarSchema.from_warehouse(run.warehouse), step.stamp
            )
        )


def _is_append_only(
    tables: Iterable[Table], changes: StarSchema, since: datetime
) -> bool:
    """Return whether there were no deletes, full reloads or updates to existing orders."""
    if any(table.lost_rows_since(since) for table in tables):
        return False
    was_merged = CHANGE_TYPE in changes.orders.columns
    return (
        not was_merged
        or changes.orders.filter(F.col(CHANGE_TYPE) == "updated").isEmpty()
    )


def _is_gold_built(warehouse: Warehouse, since: datetime) -> bool:
    return since > INITIAL_WATERMARK and all(
        warehouse.gold[name].exists() for name in GOLD_AMOUNT_COLUMNS
    )


def refresh_gold(run: LoadRun) -> None:
    """Incrementally refresh gold from the curated rows written since its last successful run.

    Falls back to a full rebuild after fact deletes or updates, as new rows lack the old values.
    """
    warehouse = run.warehouse
    with run.step(AGGREGATE_GOLD) as step:
        star = StarSchema.from_warehouse(warehouse)
        tables = [warehouse.curated[source.curated] for source in SOURCES]
        changes = StarSchema(
            *(step.unprocessed(table, "transformation_timestamp") for table in tables)
        )
        if not (
            _is_gold_built(warehouse, step.since)
            and _is_append_only(tables, changes, step.since)
        ):
            step.store(plan_rebuilds(warehouse, star, step.stamp))
        elif any(table.changed_since(step.since) for table in tables):
            step.store(_plan_refreshes(warehouse, star, changes, step))


def get_star_if_gold_current(run: LoadRun) -> StarSchema | None:
    """Return a snapshot of the curated tables if gold is up to date with them, otherwise None."""
    warehouse = run.warehouse
    since = run.audit.watermark(AGGREGATE_GOLD)
    tables = (warehouse.curated[source.curated] for source in SOURCES)
    is_stale = any(
        table.changed_since(since) or table.lost_rows_since(since) for table in tables
    )
    is_current = (
        _is_gold_built(warehouse, since) and since <= utc_now() and not is_stale
    )
    return StarSchema.from_warehouse(warehouse) if is_current else None


def _find_changed_member_ids(
    before: DataFrame, after: DataFrame, source: Source
) -> DataFrame:
    """Return ids of members that were inserted, deleted or changed in a wide table attribute."""
    combined = union_by_name(
        select_existing(df, [source.key, *source.traits]) for df in (before, after)
    )
    return distinct_ids(
        combined.groupBy(combined.columns).count().filter("count = 1"), source.key
    )


def repair_gold(
    run: LoadRun,
    snapshot: StarSchema | None,
    delete_conditions: Mapping[Source, Column],
) -> None:
    """Update gold after a repair has replaced fact rows and restored dimension rows.

    ``snapshot`` is the result of :func:`get_star_if_gold_current` before the repair, and
    ``delete_conditions`` match the fact rows that were deleted. Only the affected orders are
    rewritten in the wide table. Without a snapshot, such as after an interrupted repair, those
    orders are unknown and the table is fully rebuilt.
    """
    if snapshot is None:
        return aggregate_to_gold(run)
    warehouse = run.warehouse

    def refresh_wide_table() -> int:
        affected_dfs = []
        for source, old_facts in zip(FACTS, snapshot.facts):
            if source in delete_conditions:
                table = warehouse.curated[source.curated]
                affected_dfs.append(old_facts.filter(delete_conditions[source]))
                affected_dfs.append(step.unprocessed(table, "transformation_timestamp"))
        for source, old_dim, new_dim, facts in zip(
            DIMENSIONS, snapshot, star, (star.orders, star.lines)
        ):
            if warehouse.curated[source.curated].changed_since(step.since):
                changed_ids = materialize(
                    _find_changed_member_ids(old_dim, new_dim, source)
                )
                affected_dfs.append(
                    lookup_join(facts, changed_ids, source.key, "left_semi")
                )
        affected_ids = union_distinct_ids(
            "order_id", star.orders.limit(0), *affected_dfs
        )
        return refresh_sales_wide(warehouse, star, affected_ids, step.stamp)

    with run.step(AGGREGATE_GOLD) as step:
        star = StarSchema.from_warehouse(warehouse)
        _, *summary_tasks = plan_rebuilds(warehouse, star, step.stamp)
        step.store([refresh_wide_table, *summary_tasks])
