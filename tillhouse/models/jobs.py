"""Training and scoring over a folder of source tables.

A job with a ``cutoff`` predicts from that time on, and sets beside each prediction what the tables
say really happened, if they reach that far.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import truncate_to_day
from tillhouse.layout import ORDERS
from tillhouse.models.clusters import assign_clusters, buying_habits, train_clusters
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.outlook import customer_snapshot, train_churn, train_spend
from tillhouse.models.recommendations import recommend_products, get_past_purchases
from tillhouse.models.registry import save_model
from tillhouse.periods import LAST_HALF_YEAR, LAST_QUARTER
from tillhouse.plans.marts import StarSchema, order_headers
from tillhouse.reports.products import category_revenue
from tillhouse.session import tasks_sized_for
from tillhouse.sources.feeds import read_source
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def customer_clusters(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Train and save a five-cluster segmentation model, then assign each customer a cluster."""
    rfm_features = materialize(buying_habits(read_source(spark, folder, ORDERS)))
    model = train_clusters(rfm_features)
    save_model(Warehouse.open(spark, root), "customer_clusters", model)
    return assign_clusters(model, rfm_features)


def churn_prediction(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Train and save the churn model, then score every customer."""
    orders = read_source(spark, folder, ORDERS)
    model = train_churn(orders, cutoff)
    save_model(Warehouse.open(spark, root), "churn", model)
    scored = model.transform(customer_snapshot(orders, cutoff))
    return scored.select("customer_id", "days_idle", "churned", "churn_probability")


def customer_value_forecast(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Train and save the six-month spend model, then score every customer."""
    orders = read_source(spark, folder, ORDERS)
    model = train_spend(orders, cutoff)
    save_model(Warehouse.open(spark, root), "customer_spend", model)
    scored = model.transform(customer_snapshot(orders, cutoff))
    return scored.select(
        "customer_id", "recent_spend", "actual_spend", "predicted_spend"
    )


def daily_sales_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_QUARTER, days: int = 92
) -> DataFrame:
    """Forecast daily revenue for every product category, for one quarter by default."""
    star = StarSchema.from_tables(spark, folder)
    headers = order_headers(star.orders, "order_date")
    daily_revenue = category_revenue(
        star.lines, headers, star.products, truncate_to_day("order_date").alias("date")
    )
    return forecast_revenue(daily_revenue, cutoff.date(), days)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Recommend up to ten products per customer, excluding those already purchased."""
    star = StarSchema.from_tables(spark, folder)
    headers = order_headers(star.orders, "customer_id", "order_date")
    with tasks_sized_for(spark, star.lines.count()):
        return recommend_products(
            get_past_purchases(star.lines, headers, cutoff), star.products
        )
