"""Customer churn and spend models with a six-month prediction horizon.

Both models train on features as of six months before the cutoff, with labels from the six months
that follow. The label window ends at the cutoff, which prevents data leakage.
"""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_day, time_literal
from tillhouse.operators.frames import create_df_from_values, union_by_name
from tillhouse.sources.scratch import materialize

HORIZON = timedelta(days=180)

_WEEK = timedelta(weeks=1)

# Rates are smoothed by adding 90 days to customer tenure, so a single order yesterday does not
# imply one order per day. ``overdue`` measures the orders expected at that rate since the last one.
_CHURN_FEATURES_SQL = """
    SELECT *,
           sqrt(days_idle) AS idleness,
           ln(order_rows / (days_known + 90)) AS order_rate,
           log1p(recent_rows) AS recent_activity,
           log1p(days_idle * order_rows / (days_known + 90)) AS overdue,
           double(greatest(total_spend, 0)) / (days_known + 90) AS daily_spend
    FROM __THIS__
"""

# Spend variance grows with order count, so down-weight high-volume customers (e.g. guest accounts).
_SPEND_FEATURES_SQL = """
    SELECT *,
           1 - churn_probability AS stays,
           (1 - churn_probability) * daily_spend AS keeps_pace,
           1 / (1 + order_rows) AS weight
    FROM __THIS__
"""

# Round predictions for reproducibility: the last digits depend on task completion order.
_CHURN_OUTPUT_SQL = (
    "SELECT *, bround(fitted_churn, 6) AS churn_probability FROM __THIS__"
)
_SPEND_OUTPUT_SQL = """
    SELECT *, bround(greatest(fitted_spend, 0) * {season}D, 2) AS predicted_spend FROM __THIS__
"""


def customer_snapshot(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate each customer's features before ``cutoff`` and labels over the following horizon.

    The labels are ``churned`` and ``actual_spend``. Neither is used as a model feature.
    """
    order_ts = F.col("order_date")
    cutoff_ts = time_literal(cutoff)
    is_past = order_ts < cutoff_ts
    is_recent = is_past & (order_ts >= time_literal(cutoff - HORIZON))
    is_in_horizon = ~is_past & (order_ts < time_literal(cutoff + HORIZON))
    age_days = F.when(
        is_past, F.datediff(truncate_to_day(cutoff_ts), truncate_to_day(order_ts))
    )
    amount = F.col("total_amount")
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.min(age_days).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            F.count_if(is_past).alias("order_rows"),
            F.count_if(is_recent).alias("recent_rows"),
            total(F.when(is_past, amount)).alias("total_spend"),
            total(F.when(is_recent, amount)).alias("recent_spend"),
            (F.count_if(is_in_horizon) == 0).alias("churned"),
            total(F.when(is_in_horizon, amount)).alias("actual_spend"),
        )
        .filter(F.col("order_rows") > 0)
    )


def _build_training_set(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build the training snapshot, adding one synthetic example per class (Laplace smoothing).

    This prior keeps the fit well defined when the history is too short to contain both classes.
    """
    snapshot = customer_snapshot(orders, cutoff - HORIZON).drop("customer_id")
    prior_defaults = {
        name: F.lit(1).cast(dtype)
        for name, dtype in snapshot.dtypes
        if name != "churned"
    }
    prior_spend = {"actual_spend": (~F.col("churned")).cast("int")}
    prior = create_df_from_values(
        orders.sparkSession, "churned", [True, False]
    ).withColumns(prior_defaults | prior_spend)
    return materialize(
        union_by_name([snapshot, prior]).withColumn(
            "label", F.col("churned").cast("int")
        )
    )


def _build_churn_stages() -> list:
    feature_cols = ["idleness", "order_rate", "recent_activity", "overdue"]
    return [
        SQLTransformer(statement=_CHURN_FEATURES_SQL),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", predictionCol="fitted_churn", regParam=0.001, tol=0.001
        ),
        SQLTransformer(statement=_CHURN_OUTPUT_SQL),
    ]


def train_churn(orders: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression that adds ``churn_probability`` to a customer snapshot.

    See :func:`customer_snapshot` for the model's input.
    """
    return Pipeline(stages=_build_churn_stages()).fit(
        _build_training_set(orders, cutoff)
    )


def _compute_seasonal_factor(orders: DataFrame, cutoff: datetime) -> float:
    """Return orders per buyer in the forecast window a year ago, relative to the last horizon.

    Normalizing per buyer avoids mistaking business growth for seasonality. Returns 1 if there is
    less than a year of history.
    """
    order_ts = F.col("order_date")
    year_ago = cutoff - 52 * _WEEK

    def orders_per_buyer(start: datetime) -> Column:
        is_in_window = (order_ts >= time_literal(start)) & (
            order_ts < time_literal(start + HORIZON)
        )
        buyer_id = F.when(is_in_window, F.col("customer_id"))
        return F.try_divide(F.count(buyer_id), F.count_distinct(buyer_id))

    seasonal_factor = F.try_divide(
        orders_per_buyer(year_ago), orders_per_buyer(cutoff - HORIZON)
    )
    has_full_year = F.min(order_ts) < time_literal(year_ago + _WEEK)
    return orders.agg(F.when(has_full_year, seasonal_factor)).first()[0] or 1.0


def train_spend(orders: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a model that adds ``predicted_spend`` to the output of :func:`customer_snapshot`.

    The prediction is the retention probability times a fitted combination of a constant and the
    customer's daily spend rate. It is linear in that rate, so it extrapolates to very large
    accounts. A seasonal factor corrects for training on one half-year and predicting the other.
    """
    spend_stages = [
        SQLTransformer(statement=_SPEND_FEATURES_SQL),
        VectorAssembler(inputCols=["stays", "keeps_pace"], outputCol="spend_features"),
        GeneralizedLinearRegression(
            featuresCol="spend_features",
            labelCol="actual_spend",
            weightCol="weight",
            predictionCol="fitted_spend",
            fitIntercept=False,
            regParam=0.001,
        ),
        SQLTransformer(
            statement=_SPEND_OUTPUT_SQL.format(
                season=_compute_seasonal_factor(orders, cutoff)
            )
        ),
    ]
    return Pipeline(stages=_build_churn_stages() + spend_stages).fit(
        _build_training_set(orders, cutoff)
    )
