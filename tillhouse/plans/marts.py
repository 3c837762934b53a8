"""Build the three gold tables from the star schema. Orders of every status are included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_day
from tillhouse.layout import DIMENSIONS, FACTS, SOURCES
from tillhouse.operators.dedup import first_rows
from tillhouse.operators.frames import require_columns, select_existing
from tillhouse.operators.joins import (
    is_broadcastable,
    skew_join,
    key_profiles,
    lookup_join,
    suffix_conflicting_columns,
)
from tillhouse.plans.lineage import source_order_columns
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import read_source
from tillhouse.sources.warehouse import Warehouse

# Wide table columns, grouped by origin: order, product, order line, customer and payment.
WIDE_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "total_amount",
    "product_name",
    "category",
    "sub_category",
    "brand",
    "quantity",
    "line_total",
    "first_name",
    "last_name",
    "city",
    "state",
    "segment",
    "payment_method",
    "payment_amount",
)

_CONTACT_COLUMNS = ("customer_id", "first_name", "last_name", "email")


class StarSchema(NamedTuple):
    """Two dimension tables with one row per key, and three fact tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    payments: DataFrame

    @property
    def facts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.orders, self.lines, self.payments

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> StarSchema:
        return cls(*(warehouse.curated[source.curated].read() for source in SOURCES))

    @classmethod
    def from_tables(cls, spark: SparkSession, source_dir: str) -> StarSchema:
        """The star that a full load of the source tables would store."""
        source_dfs = {
            source: read_source(spark, source_dir, source) for source in SOURCES
        }
        dimensions = (
            first_rows(source_dfs[source], source.key, "row_no", *source.attributes)
            for source in DIMENSIONS
        )
        return cls(*dimensions, *(source_dfs[source] for source in FACTS))


def order_headers(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders by id, keeping the given columns from the first row received."""
    return first_rows(
        orders, "order_id", *columns, order_by=source_order_columns(orders)
    )


def sales_per_day(orders: DataFrame, *figures: Column) -> DataFrame:
    """Compute total sales, order count and any extra aggregates for each day with orders."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(truncate_to_day("order_date").alias("order_date"))
        .agg(
            total("total_amount").alias("total_sales"),
            F.count("order_id").alias("total_orders"),
            *figures,
        )
    )


def daily_summary(orders: DataFrame, *figures: Column) -> DataFrame:
    """Build the dashboard table: :func:`sales_per_day` with ``order_date`` copied to ``date``."""
    return sales_per_day(orders, *figures).withColumn("date", F.col("order_date"))


def spend_per_customer(orders: DataFrame) -> DataFrame:
    """Compute first and last order date, total spend and order count per customer id.

    Ids that are missing from the customer dimension are included.
    """
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            total("total_amount").alias("total_spend"),
            F.count("order_id").alias("orders_count"),
        )
    )


def customer_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the marketing table. Orders are aggregated before the join to avoid key skew."""
    contacts = require_columns(customers, _CONTACT_COLUMNS).select(*_CONTACT_COLUMNS)
    return spend_per_customer(orders).join(contacts, "customer_id")


def with_join_keys(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*columns, *(source.key for source in SOURCES)]))


def sales_wide(star: StarSchema, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """Denormalise to one row per order row, line and payment, with product and customer details.

    Unpaid orders are kept with null payment columns; other unmatched rows are dropped. The joins
    repeat amounts across rows, so do not sum amounts from this table. A column whose name conflicts
    with one in an earlier table gets its own table's suffix. Requested columns that don't exist
    are omitted.
    """
    required_columns = with_join_keys(columns)
    seen_columns = set(star.orders.columns)

    def prepare_for_join(df: DataFrame, join_key: str, suffix: str) -> DataFrame:
        renamed_df = suffix_conflicting_columns(df, seen_columns, join_key, suffix)
        seen_columns.update(renamed_df.columns)
        return select_existing(renamed_df, required_columns)

    orders = select_existing(star.orders, required_columns)
    lines = prepare_for_join(star.lines, "order_id", "_line")
    products = prepare_for_join(star.products, "product_id", "_prod")
    customers = prepare_for_join(star.customers, "customer_id", "_cust")
    payments = prepare_for_join(star.payments, "order_id", "_pay")

    profile_tasks = [
        partial(key_profiles, orders, "order_id", "customer_id"),
        partial(key_profiles, lines, "order_id", "product_id"),
        partial(key_profiles, payments, "order_id"),
    ]
    profiles = run_concurrently(orders.sparkSession, profile_tasks)
    (
        (order_profile, customer_profile),
        (line_profile, product_profile),
        (payment_profile,),
    ) = profiles

    # Run the fan-out join last so that its output is not shuffled again.
    customer_orders = lookup_join(
        orders, customers, "customer_id", profile=customer_profile
    )
    order_payments = skew_join(
        customer_orders,
        payments,
        "order_id",
        "left",
        profiles=(order_profile, payment_profile),
    )
    sales_profiles = line_profile, order_profile.joined(payment_profile)
    if is_broadcastable(products):
        # A broadcast join can run after the fan-out, keeping product columns out of the shuffle.
        sales_df = skew_join(lines, order_payments, "order_id", profiles=sales_profiles)
        wide_df = sales_df.join(products, "product_id")
    else:
        enriched_lines = lookup_join(
            lines, products, "product_id", profile=product_profile
        )
        wide_df = skew_join(
            enriched_lines, order_payments, "order_id", profiles=sales_profiles
        )
    return select_existing(wide_df, columns)
