"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import pytest

from tests.comparison import connect_duckdb
from tillhouse.reports import jobs

pytestmark = pytest.mark.usefixtures("at_scale")


def test_approx_unique_customers_is_within_five_percent(spark, any_folder):
    exact = connect_duckdb(any_folder).execute("""
        SELECT period, date_trunc(period, order_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM src_orders, unnest(['day', 'month', 'year']) AS periods (period)
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """)
    estimates = sorted(jobs.approx_unique_customers(spark, any_folder).collect())
    for row, (*period_fields, customer_count) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert list(row[:3]) == period_fields
        assert row.unique_customers == pytest.approx(customer_count, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, any_folder
):
    exact = connect_duckdb(any_folder).execute("""
        WITH segments AS (
            SELECT customer_id, first(segment ORDER BY row_no) AS segment
            FROM src_customers GROUP BY customer_id
        )
        SELECT segments.segment, date_trunc('month', order_date)::DATE,
               list(total_amount ORDER BY total_amount)
        FROM src_orders LEFT JOIN segments USING (customer_id)
        WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY ALL
    """)
    amounts_by_group = {
        (segment, month): amounts for segment, month, amounts in exact.fetchall()
    }
    for row in jobs.approx_order_value_quantiles(spark, any_folder).collect():
        amounts = amounts_by_group.pop((row.segment, row.sales_month))
        assert row.order_rows == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, amount in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(amounts)), 1)
            assert (
                amount
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )
    assert not amounts_by_group


def test_approx_best_sellers_includes_frequent_and_excludes_rare_products(
    spark, any_folder
):
    exact = connect_duckdb(any_folder).execute("""
        SELECT date_trunc('month', arrived_at)::DATE AS month, product_id, count(*),
               sum(count(*)) OVER (PARTITION BY month)
        FROM src_order_lines WHERE product_id IS NOT NULL
        GROUP BY month, product_id
    """)
    estimates = {
        row[:2]: row for row in jobs.approx_best_sellers(spark, any_folder).collect()
    }
    for month, product_id, line_count, month_lines in exact.fetchall():
        if row := estimates.pop((month, product_id), None):
            assert line_count >= 0.001 * month_lines >= abs(row.line_count - line_count)
            assert row.month_lines == month_lines
        else:
            assert line_count < 0.002 * month_lines
    assert not estimates


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    """One day of data whose customer, amount and product cardinalities far exceed sketch capacity."""
    folder = tmp_path_factory.mktemp("crowded")
    df = spark.range(300_000).selectExpr(
        "id AS row_no",
        "string(id DIV 2) AS customer_id",
        "string(floor(pow(1e6, id / 300000))) AS product_id",
        "CAST(xxhash64(id) / 1000 AS DECIMAL(18, 2)) AS total_amount",
        "timestamp_ntz '2024-05-05' AS order_date",
        "order_date AS arrived_at",
        "'Retail' AS segment",
    )
    for name in (
        "src_customers",
        "src_products",
        "src_orders",
        "src_order_lines",
        "src_payments",
    ):
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(
    params=["retail_folder", "awkward_folder", "crowded_folder", "empty_folder"]
)
def any_folder(request):
    return request.getfixturevalue(request.param)
