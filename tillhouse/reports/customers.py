"""Customer reports. Orders are pre-aggregated per customer to avoid skew from the guest account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import count_or_zero, safe_divide, total
from tillhouse.functions.times import (
    truncate_to_day,
    month_index,
    truncate_to_month,
    unix_seconds,
)
from tillhouse.operators.dedup import distinct_ids
from tillhouse.operators.ordered import with_quantile_scores
from tillhouse.plans.marts import spend_per_customer

_HIGH_RISK_DAYS, _MEDIUM_RISK_DAYS = 180, 90
_TOP_SCORE, _VIP_SCORE = 5, 4


def _median_gap(dates: Column) -> Column:
    """Return the median number of days between consecutive dates in a sorted array."""
    gap_count = F.array_size(dates) - 1
    gaps = F.sort_array(
        F.zip_with(
            F.slice(dates, 2, gap_count), F.slice(dates, 1, gap_count), F.datediff
        )
    )
    lower, upper = (
        F.get(gaps, (n / 2).cast("int")) for n in (gap_count - 1, gap_count)
    )
    return (lower + upper) / 2


def churn_risk(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Classify churn risk by days since each customer's last order, as of the latest order date."""
    order_day = truncate_to_day("order_date")
    as_of_date = orders.agg(F.max(order_day)).scalar()
    # Collect distinct days, so the array size is bounded by the date range, not the order count.
    order_days = orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(order_day)).alias("days")
    )
    days_idle = F.col("days_idle")
    risk_conditions = {
        "never_ordered": days_idle.isNull(),
        "high": days_idle > _HIGH_RISK_DAYS,
        "medium": days_idle > _MEDIUM_RISK_DAYS,
    }
    return (
        distinct_ids(customers, "customer_id")
        .join(order_days.filter(F.array_size("days") > 0), "customer_id", "left")
        .select(
            "customer_id",
            count_or_zero(F.array_size("days")).alias("order_days"),
            F.array_max("days").alias("last_order_day"),
            F.datediff(as_of_date, F.array_max("days")).alias("days_idle"),
            _median_gap(F.col("days")).alias("median_gap_days"),
        )
        .withColumn(
            "churn_risk", first_matching_label(risk_conditions, otherwise="low")
        )
    )


def rfm_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Score known customers from 1 to 5 by the recency, frequency and spend of dated orders."""
    customer_metrics = (
        spend_per_customer(orders.filter(F.col("order_date").isNotNull()))
        .join(distinct_ids(customers, "customer_id"), "customer_id", "left_semi")
        .select("customer_id", "last_order", "orders_count", "total_spend")
    )
    score_cols = {
        "recency_score": unix_seconds("last_order"),
        "frequency_score": F.col("orders_count"),
        "spend_score": F.col("total_spend"),
    }
    scored = with_quantile_scores(customer_metrics, _TOP_SCORE, **score_cols)
    return scored.withColumn("is_vip", F.least(*score_cols) >= _VIP_SCORE)


def cohort_values(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative value per customer for each first-purchase cohort.

    Both windows have one row per month in each partition, so the date range bounds their size.
    """
    cohort_activity = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("month_no", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "month_no")
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "month_no",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )
