"""Timeliness checks: late-arriving orders, early-arriving facts and gaps in feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import count_or_zero, amount_or_zero, safe_divide, total
from tillhouse.functions.times import truncate_to_day, seconds_between


def compute_lookback_losses(orders: DataFrame) -> DataFrame:
    """For each observed delay in days, compute what a load with that lookback would miss."""
    days_late = F.greatest(
        F.datediff(truncate_to_day("arrived_at"), truncate_to_day("order_date")),
        F.lit(0),
    )
    totals_by_delay = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(days_late.alias("lookback_days"))
        .agg(F.count("*").alias("row_count"), total("total_amount").alias("amount"))
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay in days.
    delay_window = Window.orderBy(F.desc("lookback_days"))
    missed_window = delay_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    missed_count = count_or_zero(F.sum("row_count").over(missed_window))
    total_count = F.sum("row_count").over(full_window)
    return totals_by_delay.select(
        "*",
        missed_count.alias("missed_rows"),
        amount_or_zero(F.sum("amount").over(missed_window)).alias("missed_amount"),
        safe_divide(total_count - missed_count, total_count).alias("caught_share"),
    )


def find_early_arriving_facts(
    fact_df: DataFrame, orders: DataFrame, amount_column: str
) -> DataFrame:
    """Summarise the lines or payments that arrived before their order, by number of days early.

    Until the order arrives, a nightly check reports them as orphans and the wide table omits them.
    """
    arrival_day = truncate_to_day("arrived_at")
    order_arrivals = orders.groupBy("order_id").agg(
        F.min(arrival_day).alias("known_from")
    )
    return (
        fact_df.groupBy("order_id", arrival_day.alias("day"))
        .agg(F.count("*").alias("rows"), F.sum(amount_column).alias("amount"))
        .join(order_arrivals, "order_id")
        .filter(F.col("day") < F.col("known_from"))
        .groupBy(F.datediff("known_from", "day").alias("days_early"))
        .agg(F.sum("rows").alias("row_count"), total("amount").alias("amount"))
    )


def find_arrival_gaps(df: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find gaps between arrivals longer than ``threshold_hours``, which has a floor of 24.

    Such a gap runs from the last arrival of one day to the first arrival of a later day, so the
    unpartitioned window only has to sort one row per day.
    """
    daily_arrivals = df.groupBy(truncate_to_day("arrived_at")).agg(
        F.min("arrived_at").alias("resumed_at"),
        F.max("arrived_at").alias("last_arrival"),
    )
    gap_start = F.lag("last_arrival").over(Window.orderBy("resumed_at"))
    gap_seconds = seconds_between("silent_from", "resumed_at")
    return (
        daily_arrivals.select(gap_start.alias("silent_from"), "resumed_at")
        .filter(gap_seconds > max(threshold_hours, 24) * 3600)
        .withColumn("silent_hours", safe_divide(gap_seconds, F.lit(3600)))
    )
