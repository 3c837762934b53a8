"""Approximate aggregations. Each task builds fixed-size sketches, and only those are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import CENT
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.layout import COUNT, MONEY
from tillhouse.operators.joins import lookup_join

# 2^14 HyperLogLog buckets: at most 16 kB a day, for a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks m items has a count error of at most 2.7 / m of all rows.
_TRACKED_ITEMS_FACTOR = 10


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's order row count and a mergeable HyperLogLog sketch of its customers."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS)
    return (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy(truncate_to_day("order_date").alias("day"))
        .agg(F.count("*").alias("order_rows"), sketch.alias("customers"))
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year by merging the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("period_type", "period_start"))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def order_value_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate order value quantiles per segment and month. Each quantile is an observed amount."""
    valid_orders = orders.dropna(subset=["order_date", "total_amount"])
    sketch = F.kll_sketch_agg_bigint(
        (F.col("total_amount") * 100).cast(COUNT), _KLL_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_QUANTILES.values()))
    )
    quantile_cols = {
        name: (F.col("cents")[i] * CENT).cast(MONEY)
        for i, name in enumerate(_QUANTILES)
    }
    return (
        lookup_join(
            valid_orders,
            customers.select("customer_id", "segment"),
            "customer_id",
            "left",
        )
        .groupBy("segment", truncate_to_month("order_date").alias("sales_month"))
        .agg(F.count("*").alias("order_rows"), quantile_cents.alias("cents"))
        .withColumns(quantile_cols)
        .drop("cents")
    )


def best_sellers(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products whose estimated share of a month's order lines is at least ``min_share``.

    The estimation error is below a third of that share. The default therefore includes every
    product with at least 0.2% of the lines, and none with less than 0.1%.
    """
    top_k = int(1.5 / min_share)
    sketch_args = map(F.lit, (top_k, top_k * _TRACKED_ITEMS_FACTOR))
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy(truncate_to_month("arrived_at").alias("sales_month"))
        .agg(
            F.count("*").alias("month_lines"),
            F.call_function("approx_top_k", "product_id", *sketch_args).alias("top"),
        )
        .select("*", F.inline("top").alias("product_id", "line_count"))
        .filter(F.col("line_count") >= F.col("month_lines") * min_share)
        .select("sales_month", "product_id", "month_lines", "line_count")
    )
