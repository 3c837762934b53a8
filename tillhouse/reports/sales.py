"""Sales reports over time and by category, state and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    classify_against_baseline,
    amount_or_zero,
    safe_divide,
    total,
)
from tillhouse.operators.dedup import top_k_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.marts import StarSchema, order_headers, sales_per_day

_DAYS_PER_WEEK = 7


def best_days(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the days with the highest sales, breaking ties by earliest date."""
    daily = sales_per_day(
        orders, F.count_distinct("customer_id").alias("unique_customers")
    )
    daily = daily.withColumnRenamed("order_date", "date")
    return top_k_rows(daily, [F.desc("total_sales"), "date"], count, "sales_rank")


def trend(daily: DataFrame) -> DataFrame:
    """Return daily sales in date order, with a seven-day moving average and year-to-date total.

    The input has one row per day, so the date range bounds the size of each window partition.
    """
    date_window = Window.orderBy(F.unix_date("date"))
    week_window = date_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    ytd_window = date_window.partitionBy(F.year("date"))
    return daily.select(
        "date",
        "total_sales",
        safe_divide(
            F.sum("total_sales").over(week_window), F.lit(_DAYS_PER_WEEK)
        ).alias("average_7d"),
        amount_or_zero(F.sum("total_sales").over(ytd_window)).alias("year_to_date"),
    ).orderBy("date")


def unusual_days(daily: DataFrame, weeks: int = 7) -> DataFrame:
    """Classify daily sales against the trailing same-weekday median, filling missing days with 0.

    The input has one row per day, so the date range bounds the size of each window partition.
    """
    next_sale_date = F.lead("date").over(Window.orderBy("date"))
    fill_dates = F.sequence("date", F.coalesce(F.date_sub(next_sale_date, 1), "date"))
    gap_filled = (
        daily.select(fill_dates.alias("days"), "total_sales")
        .select(F.posexplode("days").alias("days_idle", "date"), "total_sales")
        .withColumn(
            "total_sales",
            amount_or_zero(F.when(F.col("days_idle") == 0, F.col("total_sales"))),
        )
    )
    weekday_window = (
        Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    )
    recent_sales = F.array_sort(F.collect_list("total_sales").over(weekday_window))
    baseline = F.when(F.size(recent_sales) == weeks, F.get(recent_sales, weeks // 2))
    return gap_filled.select(
        "date", "total_sales", baseline.alias("usual_sales")
    ).withColumn(
        "verdict", classify_against_baseline(F.col("total_sales"), F.col("usual_sales"))
    )


def cube(star: StarSchema) -> DataFrame:
    """Build a cube of revenue, order and customer counts by category, state and segment.

    ``rollup_level`` is a bitmask of rolled-up dimensions: category (4), state (2) and segment (1).
    Each order has one customer, and each customer one state and segment, so distinct counts are
    additive once lines are aggregated per customer and category. Only those rows are cubed.
    """
    category_cols = ["category", "all_categories"]
    per_order = (
        lookup_join(
            star.lines, star.products.select("product_id", "category"), "product_id"
        )
        .groupingSets([("order_id", "category"), ("order_id",)], "order_id", "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            F.sum("line_total").alias("revenue"),
        )
    )
    per_customer = (
        per_order.join(order_headers(star.orders, "customer_id"), "order_id")
        .groupBy("customer_id", *category_cols)
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    )
    grouping_sets = ((), ("state",), ("segment",), ("state", "segment"))
    rollup_level = (
        F.col("all_categories") * 4 + F.grouping("state") * 2 + F.grouping("segment")
    )
    metrics = {
        "revenue": total("revenue"),
        "order_count": F.sum("orders"),
        "customer_count": F.count("*"),
    }
    return (
        per_customer.join(
            star.customers.select("customer_id", "state", "segment"), "customer_id"
        )
        .groupingSets(
            [(*category_cols, *cols) for cols in grouping_sets],
            *category_cols,
            "state",
            "segment"
        )
        .agg(
            rollup_level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("rollup_level", "category", "state", "segment", *metrics)
    )
