"""Test that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, connect_duckdb, collect_rows
from tillhouse.models import jobs
from tillhouse.models.clusters import assign_clusters, buying_habits
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.outlook import customer_snapshot
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.registry import load_model
from tillhouse.periods import LAST_HALF_YEAR, LAST_QUARTER
from tillhouse.plain_sql import load_sql
from tillhouse.sources.feeds import read_table

# (job, cutoff, key columns, prediction column) for each prediction job.
PREDICTION_CASES = [
    (jobs.churn_prediction, LAST_HALF_YEAR, ["customer_id"], "churn_probability"),
    (jobs.customer_value_forecast, LAST_HALF_YEAR, ["customer_id"], "predicted_spend"),
    (jobs.daily_sales_forecast, LAST_QUARTER, ["category", "date"], "forecast_revenue"),
    (
        jobs.product_recommendations,
        LAST_QUARTER,
        ["customer_id", "product_id"],
        "score",
    ),
]

# Each model is also backtested on the preceding period, which ends by the default cutoff.
parametrize_half_year_cutoffs = pytest.mark.parametrize(
    "cutoff", [datetime(2024, 1, 1), LAST_HALF_YEAR]
)
parametrize_quarter_cutoffs = pytest.mark.parametrize(
    "cutoff", [LAST_HALF_YEAR, LAST_QUARTER]
)
QUARTER = timedelta(days=92)


def read_dated_order_lines(folder, end_date):
    query = f"""
        WITH {load_sql("tillhouse.sources", "first_rows")}
        SELECT customer_id, product_id, category, order_date, line_total
        FROM src_order_lines
        JOIN first_orders USING (order_id)
        JOIN first_products USING (product_id)
        WHERE order_date < '{end_date}'
    """
    return connect_duckdb(folder).execute(query).df()


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_model_features_match_reference_sql(spark, awkward_folder):
    orders_df = read_table(spark, awkward_folder, "src_orders")
    feature_dfs = {
        "buying_habits": buying_habits(orders_df),
        "customer_snapshot": customer_snapshot(orders_df, LAST_HALF_YEAR),
    }
    for name, df in feature_dfs.items():
        assert_matches_sql(df, load_sql("tillhouse.models", name), awkward_folder)


@parametrize_half_year_cutoffs
def test_churn_model_beats_recency_baseline(spark, warehouse, retail_folder, cutoff):
    predictions = jobs.churn_prediction(
        spark, retail_folder, warehouse.root.uri, cutoff
    ).toPandas()
    probabilities = predictions.churn_probability
    churned = predictions.churned
    assert probabilities.between(0, 1).all()
    assert compute_auc(probabilities, churned) > compute_auc(
        predictions.days_idle, churned
    )
    assert ((probabilities - churned) ** 2).mean() < 0.75 * churned.var()

    snapshot_df = customer_snapshot(
        read_table(spark, retail_folder, "src_orders"), cutoff
    )
    rescored_df = (
        load_model(warehouse, "churn")
        .transform(snapshot_df)
        .select("churn_probability")
    )
    assert sorted(rescored_df.toPandas().churn_probability) == pytest.approx(
        sorted(probabilities)
    )


@parametrize_half_year_cutoffs
def test_spend_model_beats_recent_spend_baseline(spark, retail_folder, cutoff):
    forecast = jobs.customer_value_forecast(spark, retail_folder, cutoff=cutoff)
    forecast = forecast.drop("customer_id").toPandas().astype(float)
    rank_correlation = forecast.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.recent_spend
    assert forecast.predicted_spend.sum() == pytest.approx(
        forecast.actual_spend.sum(), rel=0.25
    )


@parametrize_quarter_cutoffs
def test_sales_forecast_beats_seasonal_naive_baseline(spark, retail_folder, cutoff):
    lines = read_dated_order_lines(retail_folder, cutoff + QUARTER)
    last_week = lines[
        lines.order_date.between(cutoff - timedelta(weeks=1), cutoff, inclusive="left")
    ]
    weekday_sales = last_week.groupby(
        ["category", last_week.order_date.dt.weekday]
    ).line_total.sum()
    forecast = jobs.daily_sales_forecast(spark, retail_folder, cutoff).toPandas()
    baseline = [
        weekday_sales.get((row.category, row.date.weekday()), 0)
        for row in forecast.itertuples()
    ]

    actual = forecast.actual_revenue.astype(float)
    is_train = lines.order_date < cutoff
    assert len(forecast) == 92 * lines[is_train].category.nunique()
    holdout = lines[~is_train & lines.category.isin(forecast.category)]
    assert actual.sum() == pytest.approx(holdout.line_total.sum())
    assert (
        abs(forecast.forecast_revenue - actual).sum()
        < 0.9 * abs(baseline - actual).sum()
    )


def test_sales_forecast_is_robust_to_outliers(spark):
    days = [date(2024, 9, 30) - timedelta(days_ago) for days_ago in range(640)]
    regular_sales = [("Toys", day, 200 if day.weekday() == 5 else 100) for day in days]
    outliers = [("Bulk", date(2023, 11, 7), 10**6), ("Bulk", date(2024, 9, 24), 10**6)]
    daily_df = spark.createDataFrame(
        regular_sales + outliers, "category string, date date, revenue int"
    )
    for row in forecast_revenue(daily_df, date(2024, 10, 1), 92).collect():
        expected = (
            0 if row.category == "Bulk" else 200 if row.date.weekday() == 5 else 100
        )
        assert row.forecast_revenue == pytest.approx(expected, rel=0.15)


@parametrize_quarter_cutoffs
def test_recommendations_beat_popularity_baseline(spark, retail_folder, cutoff):
    lines = read_dated_order_lines(retail_folder, cutoff + QUARTER).dropna(
        subset="customer_id"
    )
    is_train = lines.order_date < cutoff
    train, holdout = (
        set(zip(df.customer_id, df.product_id))
        for df in (lines[is_train], lines[~is_train])
    )
    popular_products = [
        product for product, _ in Counter(sorted(p for _, p in train)).most_common()
    ]
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train}
        for product in [p for p in popular_products if (customer, p) not in train][:10]
    }
    recommendations_df = jobs.product_recommendations(spark, retail_folder, cutoff)
    recommended = set(collect_rows(recommendations_df, "customer_id", "product_id"))
    assert len(recommended) == len(baseline)
    assert not recommended & train
    assert len(recommended & holdout) > len(baseline & holdout)


@pytest.mark.usefixtures("at_scale")
def test_recommends_top_scoring_unpurchased_products_even_for_heavy_buyers(spark):
    history = {
        "all": range(300),
        "most": range(4, 300),
        "top": range(200),
        "gaps": range(0, 300, 2),
    }
    history |= {f"c{n}": range(n, 300 - 7 * n, n) for n in range(2, 36)}
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(product % 3 for product in buyer_counts.elements())
    expected = {}
    for customer, products in history.items():
        affinity = Counter(product % 3 for product in products)
        scores = (
            count
            * (
                4 / buyer_counts.total()
                + max(affinity[product % 3] - 1, 0) / category_counts[product % 3]
            )
            for product, count in buyer_counts.items()
            if product not in products
        )
        expected[customer] = pytest.approx(sorted(scores, reverse=True)[:10])

    purchases = [
        (customer, product)
        for customer, products in history.items()
        for product in products
    ]
    columns = ("id AS product_id", "id % 3 AS category", "0 AS sub_category")
    products_df = spark.range(300).selectExpr(*columns)
    result_df = recommend_products(
        spark.createDataFrame(purchases, ["customer_id", "product_id"]), products_df
    )
    actual = defaultdict(list)
    for row in result_df.orderBy("offer_rank").collect():
        assert row.product_id not in history[row.customer_id]
        actual[row.customer_id].append(row.score)
    assert {customer: actual[customer] for customer in history} == expected


def test_recommendation_ranking_parallelism_scales_with_candidate_count(
    spark, monkeypatch
):
    purchases_df = spark.range(600).selectExpr(
        "id div 3 AS customer_id", "id % 41 AS product_id"
    )
    products_df = spark.range(41).selectExpr(
        "id AS product_id", "0 AS category", "0 AS sub_category"
    )
    expected = collect_rows(recommend_products(purchases_df, products_df))
    original_conf = spark.conf.getAll
    monkeypatch.setattr("tillhouse.session._ROWS_PER_TASK", 200)
    result_df = recommend_products(purchases_df, products_df)
    assert collect_rows(result_df) == expected and spark.conf.getAll == original_conf
    assert max(collect_rows(result_df.select(F.input_file_name())).values()) <= 200


def test_clusters_have_lower_inertia_than_spend_quintiles(
    spark, warehouse, retail_folder
):
    clustered_df = jobs.customer_clusters(spark, retail_folder, warehouse.root.uri)
    customers = clustered_df.orderBy("total_spend", "customer_id").toPandas()
    features = np.log1p(
        customers[["days_idle", "order_rows", "total_spend"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.cluster_no).mean()
    distances = {
        label: ((features - centroid) ** 2).sum(axis=1)
        for label, centroid in centroids.iterrows()
    }
    assert list(centroids.sort_values("total_spend").index) == [1, 2, 3, 4, 5]
    assert (
        pd.DataFrame(distances).idxmin(axis=1) == customers.cluster_no
    ).mean() >= 0.95
    assert compute_inertia(customers.cluster_no) <= 0.8 * compute_inertia(
        customers.index * 5 // len(customers)
    )

    saved_model = load_model(warehouse, "customer_clusters")
    assert collect_rows(
        assign_clusters(saved_model, clustered_df.drop("cluster_no"))
    ) == collect_rows(clustered_df)


@pytest.mark.parametrize(("job", "cutoff", "keys", "prediction"), PREDICTION_CASES)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, tmp_path, job, cutoff, keys, prediction
):
    tables = generate_edge_case_tables(seed=4)
    holdout_overrides = {
        "customer_id": "C1",
        "total_amount": None,
        "order_date": cutoff,
    }
    altered_orders = [
        (
            order | holdout_overrides
            if (order["order_date"] or datetime.min) >= cutoff
            else order
        )
        for order in tables["src_orders"]
    ]

    def get_predictions(name, orders):
        folder = write_tables(tmp_path / name, tables | {"src_orders": orders})
        return {
            row[1:]: row[0]
            for row in job(spark, folder).select(prediction, *keys).collect()
        }

    original_predictions = get_predictions("real", tables["src_orders"])
    assert original_predictions and all(
        0 <= value < np.inf for value in original_predictions.values()
    )
    assert get_predictions("altered", altered_orders) == pytest.approx(
        original_predictions
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.customer_clusters, 1),
        (jobs.churn_prediction, 1),
        (jobs.customer_value_forecast, 1),
        (jobs.daily_sales_forecast, 92),
        (jobs.product_recommendations, 0),
    ],
)
def test_jobs_handle_single_order_and_empty_input(
    spark, tmp_path, empty_folder, job, rows
):
    sale = {"row_no": 1, "order_id": "O1", "customer_id": "C1", "product_id": "P1"}
    sale |= {"category": "Toys", "order_date": datetime(2024, 6, 30)}
    tables = dict.fromkeys(["src_orders", "src_order_lines", "src_products"], [sale])
    assert job(spark, write_tables(tmp_path, tables)).dropna().count() == rows
    assert job(spark, empty_folder).isEmpty()
