"""Order checks: validation rules, reconciliation of totals to lines, and lines dropped by joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_matching_labels, first_matching_label
from tillhouse.functions.money import (
    count_or_zero,
    amount_or_zero,
    total,
    within_tolerance,
)
from tillhouse.layout import MONEY_TOTAL
from tillhouse.operators.dedup import distinct_ids
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.marts import StarSchema, order_headers
from tillhouse.sources.warehouse import Warehouse

VALID_ORDERS = "valid_orders"
INVALID_ORDERS = "invalid_orders"


def _flag_known_keys(df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Add an ``is_known`` flag indicating whether the row's key exists in the dimension."""
    known_keys = distinct_ids(dimension_df, key).withColumn("is_known", F.lit(True))
    return lookup_join(df, known_keys, key, "left").fillna({"is_known": False})


def with_rule_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``reasons`` column naming every rule an order row violates, empty for valid rows."""
    duplicate_ids = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    rules = {
        "missing_id": F.isnull("order_id"),
        "duplicate_id": F.col("row_no") > F.col("first_row_no"),
        "missing_date": F.isnull("order_date"),
        "missing_amount": F.isnull("total_amount"),
        "unknown_customer": ~F.col("is_known"),
    }
    flagged_df = _flag_known_keys(orders, customers, "customer_id")
    flagged_df = lookup_join(
        flagged_df, duplicate_ids, "order_id", "left", profile=orders
    )
    return flagged_df.select(
        *orders.columns, all_matching_labels(rules).alias("reasons")
    )


def validate_and_store_orders(
    warehouse: Warehouse, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Write valid orders to the curated zone, and quarantine and return the invalid ones."""
    quarantine = warehouse.quarantine[INVALID_ORDERS]
    stamp = BatchStamp()
    invalid_df = with_rule_violations(orders, customers).filter(F.col("reasons") != "")
    invalid_count = quarantine.replace(stamp.curated(invalid_df))
    valid_df = orders.join(quarantine.read(), "row_no", "left_anti")
    valid_count = warehouse.curated[VALID_ORDERS].replace(stamp.curated(valid_df))
    if valid_count + invalid_count != (expected_count := orders.count()):
        raise RuntimeError(
            f"{valid_count} passed and {invalid_count} refused orders do not make {expected_count}"
        )
    return quarantine.read()


def total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders with no lines, no total, or a total that differs from the sum of their lines."""
    line_stats = lines.groupBy("order_id").agg(
        F.sum("line_total").alias("sum"), F.count("*").alias("rows")
    )
    lines_total = amount_or_zero("sum")
    rules = {
        "no_lines": F.isnull("rows"),
        "no_total": F.isnull("total_amount"),
        "mismatch": ~within_tolerance("total_amount", lines_total),
    }
    return (
        order_headers(orders, "total_amount")
        .join(line_stats, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            lines_total.alias("lines_total"),
            count_or_zero("rows").alias("line_count"),
            (F.col("total_amount") - lines_total).cast(MONEY_TOTAL).alias("difference"),
            first_matching_label(rules).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def wide_table_bridge(star: StarSchema) -> DataFrame:
    """Reconcile order lines to the wide table by join outcome: dropped, kept once or duplicated.

    The join fan-out is computed from row counts, so the wide table is never built.
    """
    line_stats = (
        _flag_known_keys(star.lines, star.products, "product_id")
        .groupBy("order_id", "is_known")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("amount"))
    )
    order_counts = (
        _flag_known_keys(star.orders, star.customers, "customer_id")
        .groupBy("order_id")
        .agg(F.count_if("is_known").alias("placed"))
    )
    payment_counts = star.payments.groupBy("order_id").agg(
        F.count("*").alias("payments")
    )

    is_known_product = F.col("is_known")
    matched_order_count = F.col("placed")
    fan_out = count_or_zero(
        F.when(is_known_product, matched_order_count * F.coalesce("payments", F.lit(1)))
    )
    join_outcomes = {
        "no_order": matched_order_count.isNull(),
        "no_product": ~is_known_product,
        "no_customer": matched_order_count == 0,
        "multiplied": fan_out > 1,
    }
    return (
        line_stats.join(order_counts, "order_id", "left")
        .join(payment_counts, "order_id", "left")
        .groupBy(
            first_matching_label(join_outcomes, otherwise="kept_once").alias("fate")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            total("amount").alias("line_amount"),
            F.sum(F.col("lines") * fan_out).alias("wide_rows"),
            total(F.col("amount") * fan_out).alias("wide_amount"),
        )
    )
