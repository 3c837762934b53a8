"""Forecast daily revenue per category as a shared seasonal index times a per-category level.

Weekly and annual seasonality is fitted once across all categories, since a small category is too
noisy to estimate it from. A category's level is the median of its recent deseasonalized daily
revenue, which is robust to promotions and closures.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_or_zero, safe_divide
from tillhouse.functions.times import truncate_to_month
from tillhouse.sources.scratch import materialize

_LEVEL_PERIOD = timedelta(weeks=16)
_TREND_YEARS = 2

# Cap daily sales at this multiple of the month's median. Larger spikes, such as one very large
# order, are not expected to recur.
_OUTLIER_FACTOR = 2.5


def _calendar_features(cutoff: date) -> Column:
    """Build one-hot weekday and half-month features and a quadratic trend frozen at the cutoff."""
    day = F.col("date")
    age_years = F.least(
        F.greatest(F.datediff(F.lit(cutoff), day) / 365, F.lit(0)), F.lit(_TREND_YEARS)
    )
    half_month = F.month(day) * 2 - (F.dayofmonth(day) <= 15).cast("int")

    def one_hot_encode(value: Column, size: int) -> Column:
        indices = F.sequence(F.lit(1), F.lit(size))
        return F.transform(indices, lambda index: (value == index).cast("double"))

    trend = F.array(age_years, age_years * age_years)
    weekday = one_hot_encode(F.dayofweek(day), 7)
    season = one_hot_encode(half_month, 24)
    return array_to_vector(F.concat(trend, weekday, season))


def _build_training_set(history: DataFrame) -> DataFrame:
    """Label each trading day with its outlier-capped sales divided by median daily sales."""
    totals = (
        history.groupBy("date")
        .agg(F.sum("revenue").alias("sales"))
        .filter(F.col("sales") > 0)
    )
    monthly_median = F.median("sales").over(
        Window.partitionBy(truncate_to_month("date"))
    )
    capped_sales = F.least("sales", monthly_median * _OUTLIER_FACTOR)
    overall_median = totals.agg(F.median("sales")).scalar()
    return totals.select(
        "date", safe_divide(capped_sales, overall_median).alias("label")
    )


def _with_seasonal_index(
    calendar: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Add the seasonal index ``busyness``, fitted by Poisson regression on past daily totals."""
    training_set = materialize(_build_training_set(history))
    if training_set.isEmpty():
        return calendar.withColumn("busyness", F.lit(1.0))
    features = _calendar_features(cutoff)
    regression = GeneralizedLinearRegression(
        family="poisson", predictionCol="busyness", regParam=0.002, tol=0.001
    )
    model = regression.fit(training_set.withColumn("features", features))
    return model.transform(calendar.withColumn("features", features)).drop("features")


def forecast_revenue(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``cutoff`` for each category with earlier sales.

    ``daily_revenue`` holds ``revenue`` per ``category`` and ``date``. Values on or after the cutoff
    are reported as ``actual_revenue`` but do not affect the forecast.
    """
    daily_revenue = materialize(daily_revenue.filter(F.col("category").isNotNull()))
    is_past = F.col("date") < cutoff
    history = daily_revenue.filter(is_past)
    date_range = F.sequence(
        F.lit(cutoff - _LEVEL_PERIOD), F.lit(cutoff + timedelta(horizon_days - 1))
    )
    calendar = (
        history.select("category").distinct().withColumn("date", F.explode(date_range))
    )

    # Window partitions are bounded: each category has one row per day in the date range.
    deseasonalized = F.when(is_past, safe_divide(amount_or_zero("revenue"), "busyness"))
    level = F.median(deseasonalized).over(Window.partitionBy("category"))
    forecast = F.greatest(level * F.col("busyness"), F.lit(0.0))
    return (
        _with_seasonal_index(calendar, history, cutoff)
        .join(daily_revenue, ["category", "date"], "left")
        .select(
            "category",
            "date",
            amount_or_zero("revenue").alias("actual_revenue"),
            F.bround(forecast, 2).alias("forecast_revenue"),
        )
        .filter(~is_past)
    )
