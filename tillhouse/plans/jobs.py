"""Load jobs over a folder of source tables. Each returns what it stored, read back.

``root`` is the warehouse in which a job stores its tables; without one it uses a scratch warehouse.
Jobs with a ``cut`` backfill in two stages: they store the state as of that time, and then apply
what arrived later in the way that a recurring load does.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audit.sources import SourceWatermarkStore
from tillhouse.audit.trail import AuditTrail
from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import count_or_zero, amount_or_zero
from tillhouse.functions.times import truncate_to_day, time_literal
from tillhouse.layout import (
    AGGREGATE_GOLD,
    CUSTOMER_STATS,
    CUSTOMERS,
    DAILY_SALES,
    DIMENSIONS,
    FACTS,
    LOAD_FACTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SALES_WIDE,
    Source,
)
from tillhouse.operators.frames import union_by_name, union_with_labels
from tillhouse.operators.merge import CHANGE_TYPE
from tillhouse.periods import LAST_HALF_YEAR, LAST_MONTH, LAST_QUARTER
from tillhouse.plans import dimensions, facts, gold, intake, marts, repairs, views
from tillhouse.plans.extract import extract_incremental
from tillhouse.plans.history import build_scd2_history
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.loads import run_incremental_load
from tillhouse.plans.marts import WIDE_COLUMNS, StarSchema
from tillhouse.plans.run import LoadRun
from tillhouse.quality.totals import control_total, control_totals, published_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    filter_arrived_after,
    filter_arrived_by,
    read_table,
    read_tables,
    build_source_feeds,
)
from tillhouse.sources.landing import DeliveredFiles
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

# Columns for tracing wide table rows back to their sources. Not all of them need to exist.
TRACING_COLUMNS = (
    "order_id",
    "status",
    "product_id",
    "status_prod",
    "unit_price",
    "discount",
    "email",
    "row_no",
    "row_no_cust",
    "arrived_at",
    "arrived_at_line",
    "status_pay",
    "arrived_at_pay",
)


def _is_written_by_batch(stamp: BatchStamp) -> Column:
    return F.col("batch_id") == stamp.batch_id


def _change_type_for_batch(stamp: BatchStamp) -> Column:
    return (
        F.when(_is_written_by_batch(stamp), F.col(CHANGE_TYPE))
        .otherwise("unchanged")
        .alias(CHANGE_TYPE)
    )


def load_dimensions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Deduplicate customers and products by id, and write both dimension tables."""
    warehouse = Warehouse.open(spark, root)
    dimensions.load_dimensions(LoadRun(warehouse), build_source_feeds(spark, folder))
    members = union_by_name(
        warehouse.curated[source.curated]
        .read()
        .withColumns(
            {"table_name": F.lit(source.curated), "member_id": F.col(source.key)}
        )
        for source in DIMENSIONS
    )
    attributes = [*CUSTOMERS.attributes, *PRODUCTS.attributes]
    return members.select(
        "table_name", "member_id", "row_no", *attributes, "process_name"
    )


def aggregate_to_gold(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the curated tables, rebuild gold, and report each gold table's size and date range."""
    warehouse = Warehouse.open(spark, root)
    run = LoadRun(warehouse)
    feeds = build_source_feeds(spark, folder)
    dimensions.load_dimensions(run, feeds)
    facts.load_facts(run, feeds)
    gold.aggregate_to_gold(run)

    def summarize_table(name: str, start_col: str, end_col: str) -> DataFrame:
        date_range = truncate_to_day(F.min(start_col)).alias(
            "first_day"
        ), truncate_to_day(F.max(end_col)).alias("last_day")
        return control_total(warehouse.gold, name, *date_range)

    summaries = [
        summarize_table(DAILY_SALES, "order_date", "order_date"),
        summarize_table(SALES_WIDE, "order_date", "order_date"),
        summarize_table(CUSTOMER_STATS, "first_order", "last_order"),
    ]
    log_entry = run.log().filter(F.col("process_name") == AGGREGATE_GOLD.name)
    return union_by_name(summaries).withColumn(
        "rows_processed", log_entry.select("rows_processed").scalar()
    )


def sales_summary_daily(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the gold table for dashboards: sales and orders per day."""
    summary = marts.daily_summary(read_table(spark, folder, "src_orders"))
    return gold.publish(Warehouse.open(spark, root), DAILY_SALES, summary)


def reporting_sales_wide(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the gold table for self-service analysis: all five sources in one wide table."""
    wide_df = marts.sales_wide(StarSchema.from_tables(spark, folder))
    return gold.publish(Warehouse.open(spark, root), SALES_WIDE, wide_df)


def reporting_customer_stats(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the gold table for marketing: each customer's first and last order, spend and count."""
    star = StarSchema.from_tables(spark, folder)
    stats = marts.customer_stats(star.orders, star.customers)
    return gold.publish(Warehouse.open(spark, root), CUSTOMER_STATS, stats)


def sales_wide_chosen_columns(
    spark: SparkSession, folder: str, columns: Sequence[str] = TRACING_COLUMNS
) -> DataFrame:
    """Build the wide table with the given columns, disambiguating duplicate names by suffix."""
    return marts.sales_wide(StarSchema.from_tables(spark, folder), columns)


def incremental_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cuts: Sequence[datetime] = (LAST_HALF_YEAR, LAST_QUARTER),
) -> DataFrame:
    """Load up to each cutoff, then load the rest, and return the control totals after each run."""
    warehouse = Warehouse.open(spark, root)
    feeds = build_source_feeds(spark, folder)
    run_totals = []
    for run_no, until in enumerate([*cuts, None], start=1):
        run_incremental_load(warehouse, feeds, until)
        totals = control_totals(warehouse, "curated", "gold")
        run_totals.append(totals.withColumn("run_no", F.lit(run_no)))
    transaction_amount = F.when(
        F.col("table_name") != PRODUCTS.curated, F.col("amount")
    )
    return union_by_name(run_totals).select(
        "run_no", "table_name", "row_count", transaction_amount.alias("amount")
    )


def delta_extract(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append to raw only the facts that arrived after the watermark recorded for the fact step."""
    warehouse = Warehouse.open(spark, root)
    audit = AuditTrail(warehouse)
    if not audit.has_watermarks():
        audit.import_watermarks(read_table(spark, folder, "watermark_writes"))
    watermark = audit.watermark(LOAD_FACTS)

    run = LoadRun(warehouse)
    feeds = build_source_feeds(spark, folder, *(source.name for source in FACTS))
    SourceWatermarkStore(warehouse).save(dict.fromkeys(feeds, watermark), by_hand=True)
    extract_incremental(run, feeds, logged_as=LOAD_FACTS)
    return union_by_name(
        warehouse.raw[source.name]
        .read()
        .filter(F.col("batch_id") == run.batch_id)
        .select(
            F.lit(source.name).alias("table_name"),
            "order_id",
            F.col(source.amount).alias("amount"),
            "arrived_at",
            time_literal(watermark).alias("watermark_used"),
        )
        for source in FACTS
    )


def append_new_orders(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Append only new orders to the fact table, and replay the batch to verify idempotency."""
    warehouse = Warehouse.open(spark, root)
    orders = read_table(spark, folder, "src_orders")
    table = warehouse.curated[ORDERS.curated]
    table.replace(BatchStamp().curated(filter_arrived_by(orders, cut)))

    batch = filter_arrived_after(orders, cut)
    stamp = BatchStamp()
    facts.append_new_orders(warehouse, batch, stamp)
    if duplicate_count := facts.append_new_orders(warehouse, batch, stamp):
        raise RuntimeError(f"replaying the batch added {duplicate_count} orders")
    return table.read().select(
        "row_no", *ORDERS.columns, _is_written_by_batch(stamp).alias("added")
    )


def upsert_fact_orders(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Upsert orders so that corrections replace existing rows, and quarantine those without ids."""
    warehouse = Warehouse.open(spark, root)
    stamp = BatchStamp()
    orders = read_table(spark, folder, "src_orders")
    facts.quarantine_orders_without_id(warehouse, orders, label="backfill")
    facts.merge_order_corrections(
        warehouse, filter_arrived_by(orders, cut), BatchStamp()
    )
    facts.merge_order_corrections(warehouse, filter_arrived_after(orders, cut), stamp)
    return (
        warehouse.curated[ORDERS.curated]
        .read()
        .select(*ORDERS.columns, _change_type_for_batch(stamp))
    )


def upsert_dim_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert each customer's latest update into the customer dimension (SCD Type 1)."""
    warehouse = Warehouse.open(spark, root)
    snapshot, updates = read_tables(spark, folder, "src_customers", "customer_updates")
    dimensions.initialize_dimension(warehouse, CUSTOMERS, snapshot, BatchStamp())
    stamp = BatchStamp()
    dimensions.merge_edits(warehouse, CUSTOMERS, updates, stamp)
    return (
        warehouse.curated[CUSTOMERS.curated]
        .read()
        .select(*CUSTOMERS.columns, _change_type_for_batch(stamp))
    )


def merge_delivered_products(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge delivered product files into the dimension, keeping each product's latest delivery."""
    warehouse = Warehouse.open(spark, root)
    snapshot = read_table(spark, folder, "src_products")
    dimensions.initialize_dimension(warehouse, PRODUCTS, snapshot, BatchStamp())

    lines = intake.validate_lines(
        DeliveredFiles.from_tables(spark, folder).named(PRODUCTS.file_name)
    )
    updates = materialize(intake.typed_records(lines, PRODUCTS))
    stamp = BatchStamp()
    merge_task = partial(dimensions.merge_edits, warehouse, PRODUCTS, updates, stamp)
    quarantine_task = partial(
        intake.quarantine_lines, warehouse, lines, stamp, Table.replace
    )
    run_concurrently(spark, [merge_task, quarantine_task])
    return (
        warehouse.curated[PRODUCTS.curated].read().select(*PRODUCTS.columns, "file_id")
    )


def _store_history(
    warehouse: Warehouse, folder: str, source: Source, name: str
) -> DataFrame:
    snapshot, updates = read_tables(warehouse.spark, folder, source.table, source.edits)
    history = build_scd2_history(snapshot, updates, source)
    warehouse.curated[name].replace(BatchStamp().curated(history))
    return warehouse.curated[name].read().select(*history.columns)


def customer_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity period for each version."""
    return _store_history(
        Warehouse.open(spark, root), folder, CUSTOMERS, "customer_history"
    )


def product_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product history for point-in-time price and category lookups."""
    return _store_history(
        Warehouse.open(spark, root), folder, PRODUCTS, "product_history"
    )


def refresh_daily_period(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_MONTH,
) -> DataFrame:
    """Recompute the daily summary only for days affected by orders arriving after the cutoff."""
    warehouse = Warehouse.open(spark, root)
    orders = read_table(spark, folder, "src_orders")
    gold.publish(
        warehouse, DAILY_SALES, marts.daily_summary(filter_arrived_by(orders, cut))
    )

    stamp = BatchStamp()
    gold.refresh_daily_summary(
        warehouse, orders, filter_arrived_after(orders, cut), stamp
    )
    summary = (
        warehouse.gold[DAILY_SALES]
        .read()
        .withColumn("refreshed", _is_written_by_batch(stamp))
    )
    return summary.select("order_date", "total_sales", "total_orders", "refreshed")


def refresh_customer_stats(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_QUARTER,
) -> DataFrame:
    """Refresh customer statistics with orders arriving after the cutoff and all customer updates."""
    warehouse = Warehouse.open(spark, root)
    orders = read_table(spark, folder, "src_orders")
    snapshot, updates = read_tables(spark, folder, "src_customers", "customer_updates")
    customers = warehouse.curated[CUSTOMERS.curated]
    dimensions.initialize_dimension(warehouse, CUSTOMERS, snapshot, BatchStamp())
    stats = marts.customer_stats(filter_arrived_by(orders, cut), customers.read())
    initial_stats = gold.publish(warehouse, CUSTOMER_STATS, stats)

    stamp = BatchStamp()
    dimensions.merge_edits(warehouse, CUSTOMERS, updates, stamp)
    affected_ids = gold.union_distinct_ids(
        "customer_id", filter_arrived_after(orders, cut), updates
    )
    gold.refresh_customer_stats(
        warehouse, orders, customers.read(), affected_ids, stamp
    )

    existing_ids = initial_stats.select("customer_id", F.lit(True).alias("known"))
    change_type = first_matching_label(
        {"inserted": F.isnull("known"), "refreshed": _is_written_by_batch(stamp)},
        "kept",
    )
    refreshed_stats = (
        warehouse.gold[CUSTOMER_STATS].read().join(existing_ids, "customer_id", "left")
    )
    return refreshed_stats.select(
        *initial_stats.columns, change_type.alias(CHANGE_TYPE)
    )


def refresh_sales_wide(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_MONTH,
) -> DataFrame:
    """Refresh the wide table, rebuilding only orders affected by rows arriving after the cutoff."""
    warehouse = Warehouse.open(spark, root)
    star = StarSchema.from_tables(spark, folder)
    star_at_cutoff = StarSchema(
        star.customers,
        star.products,
        *(filter_arrived_by(df, cut) for df in star.facts),
    )
    gold.publish(warehouse, SALES_WIDE, marts.sales_wide(star_at_cutoff))

    stamp = BatchStamp()
    affected_ids = gold.union_distinct_ids(
        "order_id", *(filter_arrived_after(df, cut) for df in star.facts)
    )
    gold.refresh_sales_wide(warehouse, star, affected_ids, stamp)
    wide_df = warehouse.gold[SALES_WIDE].read()
    return wide_df.select(*WIDE_COLUMNS, _is_written_by_batch(stamp).alias("refreshed"))


def fill_missing_dimensions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Add placeholder members for orphaned fact keys, merge the updates, and return all members."""
    warehouse = Warehouse.open(spark, root)

    def fill_dimension(source: Source, fact_source: Source, name: str) -> DataFrame:
        snapshot, updates, sales = read_tables(
            spark, folder, source.table, source.edits, fact_source.table
        )
        table = warehouse.curated[source.curated]
        key = source.key
        dimensions.initialize_dimension(warehouse, source, snapshot, BatchStamp())
        aggregates = F.count("*").alias("n"), F.sum(fact_source.amount).alias("sum")
        fact_totals = materialize(sales.groupBy(key).agg(*aggregates))
        dimensions.add_placeholders(warehouse, source, fact_totals, BatchStamp())
        placeholders = dimensions.get_placeholders(table).select(
            key, F.lit(True).alias("was")
        )
        dimensions.merge_edits(warehouse, source, updates, BatchStamp())
        unresolved = dimensions.get_placeholders(table).select(
            key, F.lit(True).alias("still")
        )

        member_state = first_matching_label(
            {"placeholder": F.col("still"), "resolved": F.col("was")}, "regular"
        )
        flagged_members = table.read().join(
            placeholders.join(unresolved, key, "left"), key, "left"
        )
        return flagged_members.join(fact_totals, key, "left").select(
            F.lit(source.curated).alias("table_name"),
            F.col(key).alias("member_id"),
            member_state.alias("member_state"),
            F.col(name).alias("member_name"),
            count_or_zero("n").alias("fact_rows"),
            amount_or_zero("sum").alias("amount"),
        )

    dimension_specs = (
        (CUSTOMERS, ORDERS, "last_name"),
        (PRODUCTS, ORDER_LINES, "product_name"),
    )
    return union_by_name(
        run_concurrently(
            spark, (partial(fill_dimension, *spec) for spec in dimension_specs)
        )
    )


def publish_gold(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_MONTH,
    database: str | None = None,
) -> DataFrame:
    """Publish gold as of the cutoff and again in full, and return the views' totals after each."""
    warehouse = Warehouse.open(spark, root)
    star = StarSchema.from_tables(spark, folder)
    star_at_cutoff = StarSchema(
        star.customers,
        star.products,
        *(filter_arrived_by(df, cut) for df in star.facts),
    )
    database = database or f"gold_{uuid4().hex}"
    totals_by_version = {}
    for version, inputs in enumerate((star_at_cutoff, star), start=1):
        run_concurrently(spark, gold.plan_rebuilds(warehouse, inputs, BatchStamp()))
        views.create_gold_views(warehouse, database)
        totals_by_version[version] = materialize(published_totals(spark, database))
    return union_with_labels("edition", totals_by_version)


def rollback_batch(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cuts: tuple[datetime, datetime] = (LAST_HALF_YEAR, LAST_QUARTER),
) -> DataFrame:
    """Load three batches, roll back the second, and return the control totals before and after."""
    warehouse = Warehouse.open(spark, root)
    feeds = build_source_feeds(spark, folder)
    runs = [LoadRun(warehouse) for _ in cuts]
    for run, until in zip(runs, cuts):
        extract_incremental(run, feeds, until)
    run_incremental_load(warehouse, feeds)

    totals_before = control_totals(warehouse, "curated", "gold")
    repairs.roll_back_extraction(warehouse, runs[1].batch_id)
    totals_by_stage = {
        "before": totals_before,
        "after": control_totals(warehouse, "curated", "gold"),
    }
    return union_with_labels("stage", totals_by_stage).drop("zone")
