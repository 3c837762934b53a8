"""Streaming gold aggregates. Both are maintained per day, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import truncate_to_day, seconds_between
from tillhouse.layout import DAILY_SALES, PRODUCTS
from tillhouse.plans.gold import publish
from tillhouse.plans.marts import daily_summary
from tillhouse.reports.products import line_metrics, summed_line_metrics
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import update_running_totals, start_stream

CATEGORY_REVENUE = "rolling_category_revenue"

_LATE_THRESHOLD_SECONDS = 24 * 60 * 60


def start_daily_sales(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily sales summary, with each day's late row count and latest arrival time."""
    is_late = seconds_between("order_date", "arrived_at") > _LATE_THRESHOLD_SECONDS
    summary_df = daily_summary(
        orders,
        F.count_if(is_late).alias("late_rows"),
        F.max("arrived_at").alias("last_arrival"),
    )

    def publish_summary(full_summary_df: DataFrame, _: str) -> None:
        publish(warehouse, DAILY_SALES, full_summary_df)

    return start_stream(
        warehouse,
        DAILY_SALES,
        summary_df,
        publish_summary,
        every,
        output_mode="complete",
    )


def aggregate_rolling_windows(daily_df: DataFrame, days: int) -> DataFrame:
    """Sum daily category metrics over every non-empty rolling window of ``days`` days."""
    window_starts = F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
    windowed_df = daily_df.withColumn("window_start", window_starts)
    return windowed_df.groupBy("window_start", "category").agg(*summed_line_metrics())


def start_category_revenue(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Maintain revenue per category over rolling windows of arrival dates.

    Each batch is pre-aggregated by product and day before joining the product dimension, so best
    sellers do not skew the join, and only daily totals are exploded into windows.
    """

    def update_revenue(batch_df: DataFrame, label: str) -> None:
        products_df = (
            warehouse.curated[PRODUCTS.curated].read().select("product_id", "category")
        )
        metrics_df = (
            batch_df.groupBy("product_id", truncate_to_day("arrived_at").alias("day"))
            .agg(*line_metrics())
            .join(products_df, "product_id")
            .drop("product_id")
        )
        daily_totals = update_running_totals(
            warehouse.state["category_days"], metrics_df, ["day", "category"], label
        )
        publish(
            warehouse,
            CATEGORY_REVENUE,
            aggregate_rolling_windows(daily_totals.after, days),
        )

    return start_stream(warehouse, CATEGORY_REVENUE, lines, update_revenue, every)
