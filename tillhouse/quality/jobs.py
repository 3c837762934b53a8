"""Data quality jobs over a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layout import (
    CUSTOMERS,
    FACTS,
    KEYED_SOURCES,
    NAME_COLUMNS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    Source,
)
from tillhouse.operators.dedup import first_rows
from tillhouse.operators.frames import union_by_name, union_with_labels
from tillhouse.periods import LAST_HALF_YEAR, LAST_MONTH
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.extract import extract_incremental
from tillhouse.plans.facts import load_facts
from tillhouse.plans.marts import StarSchema, daily_summary
from tillhouse.plans.run import LoadRun
from tillhouse.quality import arrivals, keys, orders, profiles, verification
from tillhouse.sources.feeds import filter_arrived_by, read_source, build_source_feeds
from tillhouse.sources.warehouse import Warehouse

# Foreign key relationships as (referencing fact source, referenced source).
_FOREIGN_KEYS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_product": (ORDER_LINES, PRODUCTS),
    "line_order": (ORDER_LINES, ORDERS),
    "payment_order": (PAYMENTS, ORDERS),
}


def reconcile_row_counts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the five sources into the curated zone and check that only deduplication removed rows."""
    warehouse = Warehouse.open(spark, root)
    run = LoadRun(warehouse)
    feeds = build_source_feeds(spark, folder)
    load_dimensions(run, feeds)
    load_facts(run, feeds)
    return verification.row_count_reconciliation(warehouse, feeds)


def reconcile_daily_sales(
    spark: SparkSession, folder: str, cut: datetime = LAST_MONTH
) -> DataFrame:
    """List the days on which a daily summary built as of ``cut`` no longer matches the orders."""
    orders_df = read_source(spark, folder, ORDERS)
    return verification.find_mismatched_days(
        daily_summary(filter_arrived_by(orders_df, cut)), orders_df
    )


def lineage_check(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Ingest orders in two runs split at ``cut``, and check each run's rows against the audit log."""
    warehouse = Warehouse.open(spark, root)
    feeds = build_source_feeds(spark, folder, ORDERS.name)
    for until in (cut, None):
        extract_incremental(LoadRun(warehouse), feeds, until)
    return verification.lineage_by_run(warehouse, ORDERS.name)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate customer, product and order ids."""
    return union_by_name(
        keys.find_duplicate_keys(read_source(spark, folder, source), source)
        for source in KEYED_SOURCES
    )


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys in the facts, with the affected amount and a suggested match."""

    def find_orphans(fact_source: Source, parent_source: Source) -> DataFrame:
        source_dfs = (
            read_source(spark, folder, source)
            for source in (fact_source, parent_source)
        )
        return keys.find_orphan_keys(*source_dfs, parent_source.key, fact_source.amount)

    return union_with_labels(
        "reference_name",
        {name: find_orphans(*sources) for name, sources in _FOREIGN_KEYS.items()},
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every business column of the five sources, to spot bad data before loading."""

    def profile_source(source: Source) -> DataFrame:
        return profiles.profile_columns(
            read_source(spark, folder, source).select(*source.columns)
        )

    return union_with_labels(
        "table_name", {source.table: profile_source(source) for source in SOURCES}
    )


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each customer's first and last name."""
    customers = first_rows(
        read_source(spark, folder, CUSTOMERS), CUSTOMERS.key, *NAME_COLUMNS
    )
    return profiles.with_standard_names(customers, NAME_COLUMNS)


def validate_orders(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write valid orders to the curated zone and quarantine the rest with their rule violations."""
    star = StarSchema.from_tables(spark, folder)
    invalid_df = orders.validate_and_store_orders(
        Warehouse.open(spark, root), star.orders, star.customers
    )
    return invalid_df.select("row_no", *ORDERS.required, "reasons")


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose total does not match the sum of their lines."""
    star = StarSchema.from_tables(spark, folder)
    return orders.total_mismatches(star.orders, star.lines)


def wide_total_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Explain why totals from the wide table differ from those of the order lines."""
    return orders.wide_table_bridge(StarSchema.from_tables(spark, folder))


def watermark_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late orders that a nightly load by order date would miss, per lookback window."""
    return arrivals.compute_lookback_losses(read_source(spark, folder, ORDERS))


def early_arriving_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and payments that arrived before their order, by number of days early."""

    def find_early_arrivals(source: Source) -> DataFrame:
        source_dfs = (read_source(spark, folder, table) for table in (source, ORDERS))
        return arrivals.find_early_arriving_facts(*source_dfs, source.amount)

    child_sources = (ORDER_LINES, PAYMENTS)
    return union_with_labels(
        "table_name",
        {source.name: find_early_arrivals(source) for source in child_sources},
    )


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """List the arrival gaps longer than a day in each fact feed."""
    feeds = {source.name: read_source(spark, folder, source) for source in FACTS}
    return union_with_labels(
        "table_name",
        {name: arrivals.find_arrival_gaps(df) for name, df in feeds.items()},
    )
