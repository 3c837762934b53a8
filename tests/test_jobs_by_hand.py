"""Tests each job on the small shop dataset against results hand-calculated from its requirements.

The reference SQL queries have the same author as the jobs, so both could contain the same logic error.
"""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.awkward import write_tables
from tests.shop import make_basket_tables, make_shop_tables
from tillhouse.cli import JOBS

# Per job: a header with the columns to check and an optional WHERE filter, then the expected rows.
EXPECTED = {
    "load_dimensions": """member_id row_no
        C1|1
        C2|3
        C3|4
        P1|1
        P2|2""",
    "aggregate_to_gold": """table_name row_count amount rows_processed
        sales_summary_daily|3|180|13
        reporting_sales_wide|8|296|13
        reporting_customer_stats|2|175|13""",
    "sales_wide_chosen_columns": """row_no status status_prod row_no_cust WHERE order_id = 'O2'
        2|Open|Active|3
        5|Open|Active|3""",
    "append_new_orders": """row_no added
        1|False
        2|False
        3|False
        6|False
        4|True""",
    "upsert_fact_orders": """order_id total_amount change_type
        O1|30|unchanged
        O2|25|updated
        O3|100|unchanged
        O4|5|inserted""",
    "upsert_dim_customers": """customer_id city change_type
        C1|Tulsa|updated
        C2|Reno|unchanged
        C3|Provo|unchanged
        C4||inserted""",
    "merge_delivered_products": """product_id product_name unit_price file_id
        P1||11|2
        P2|Cable|20|""",
    "fill_missing_dimensions": """member_id member_state fact_rows amount WHERE fact_rows > 0
        C1|regular|2|130
        C2|regular|2|45
        c2|placeholder|1|5
        P1|regular|3|117
        P2|regular|2|38""",
    "customer_history": """version_no city valid_from valid_to is_current WHERE customer_id = 'C1'
        1|Reno||2024-08-01|False
        2|Tulsa|2024-08-01||True""",
    "product_history": """product_id version_no unit_price valid_to
        P1|1|10|2024-02-01
        P1|2|12|
        P2|1|20|""",
    "refresh_daily_period": """order_date total_sales total_orders refreshed
        2024-01-01|75|3|False
        2024-02-19|100|1|False
        2024-02-20|5|1|True""",
    "refresh_customer_stats": """customer_id total_spend orders_count change_type
        C1|130|2|refreshed
        C2|45|2|kept""",
    "refresh_sales_wide": """order_id payment_amount refreshed WHERE order_id > 'O1'
        O2||False
        O2||False
        O3|60|True
        O3|-10|True""",
    "conform_headers": """file_id verdict renamed_count missing_required unexpected_columns
        1|accepted|1||tip
        2|accepted|0||
        3|ignored|0||
        4|rejected|0|order_id|""",
    "infer_file_schemas": """column_name inferred_type null_count WHERE column_no > 3
        total_amount|string|0
        tip|bigint|1""",
    "quarantine_broken_lines": """row_no line_no reason
        4|4|bad_quoting""",
    "coerce_numbers": """row_no raw_text number_value outcome
        1|4.505|4.51|ok
        3|$4||unreadable
        5|11|11|ok
        6|11|11|ok""",
    "parse_order_dates": """row_no order_day outcome file_passes
        1|2025-01-31|ok|False
        3||unreadable|False""",
    "redelivered_files": """file_id line_count original_file_id WHERE is_repeat
        3|1|2""",
    "apply_log_calls": """execution_id status rows_processed WHERE process_name = 'Load_Facts'
        e5|SUCCESS|0
        e9|STARTED|""",
    "watermark_state": """process_name resume_from write_count
        Extract_Source_to_Raw|1900-01-01|2
        Load_Dimensions|2023-12-31|1
        Load_Facts|1900-01-01|0
        Aggregate_Gold|1900-01-01|0""",
    "recent_steps": """recency_rank execution_id WHERE recency_rank NOT BETWEEN 2 AND 4
        1|g11
        5|g7""",
    "run_outcomes": """batch_id step_count rows_processed outcome resume_step
        b1|2|600|FAILED|Load_Dimensions
        b2|1|0|FAILED|Extract_Source_to_Raw
        b3|2|60|UNFINISHED|Extract_Source_to_Raw
        b4|11|121|UNFINISHED|Extract_Source_to_Raw""",
    "step_performance": """executions failures median_seconds rows_per_second WHERE timed_count > 0
        1|0|600|1
        3|2|60|1""",
    "row_volume_anomalies": """execution_id baseline_rows verdict WHERE verdict != 'no_baseline'
        g11|10|spike""",
    "error_signatures": """signature failures batches latest_execution_id
        key # twice|2|2|e3""",
    "failure_recovery": """first_execution_id failures outage_seconds
        e2|2|3600""",
    "overlapping_steps": """execution_id blocker_count free_at
        e3|1|2024-01-01 00:30:00""",
    "missed_watermark_updates": """execution_id fallback_timestamp WHERE execution_id <= 'g1'
        e4|2023-12-31
        g1|1900-01-01""",
    "reconcile_row_counts": """raw_table raw_rows curated_rows verdict WHERE raw_table < 'p'
        customers|4|3|DEDUPLICATED
        order_lines|5|5|MATCHED
        orders|6|6|MATCHED""",
    "reconcile_daily_sales": """order_date difference problem
        2024-02-20|5|not_in_gold
        |0|undated""",
    "duplicate_keys": """key_value row_count version_count first_row_no last_row_no
        C1|2|2|1|2
        P2|2|1|2|3
        O2|2|2|2|5""",
    "orphan_records": """reference_name key_value amount suggested_id
        order_customer|c2|5|C2
        order_customer||0|
        line_order|O9|7|""",
    "column_profile": """null_count distinct_count top_value max_length WHERE padded_count = 1
        1|3| A@x.example|12
        0|3|Cash|5""",
    "standardize_names": """customer_id first_name last_name WHERE changed
        C1|Ana|Lee""",
    "validate_orders": """row_no reasons
        4|unknown_customer
        5|duplicate_id
        6|missing_id,missing_date,missing_amount,unknown_customer""",
    "order_total_mismatches": """order_id lines_total difference problem
        O2|18|2|mismatch
        O4|0|5|no_lines""",
    "wide_total_bridge": """fate line_count line_amount wide_rows wide_amount
        multiplied|4|148|8|296
        no_order|1|7|0|0""",
    "watermark_lookback": """lookback_days amount missed_rows missed_amount caught_share
        0|130|3|50|0.4
        2|20|2|30|0.6
        213|25|1|5|0.8
        286|5|0|0|1""",
    "early_arriving_facts": """table_name days_early amount
        order_lines|2|18""",
    "feed_silences": """silent_from silent_hours WHERE table_name = 'payments'
        2024-01-01|1176""",
    "zone_sql": """segment order_rows large_orders total_sales
        Retail|2|1|130
        Trade|2|0|45""",
    "top_sales_days": """sales_rank date total_sales total_orders unique_customers
        1|2024-02-19|100|1|1
        2|2024-01-01|75|3|2
        3|2024-02-20|5|1|1""",
    "daily_sales_trend": """date average_7d year_to_date
        2024-01-01|10.7143|75
        2024-02-19|14.2857|175
        2024-02-20|15|180""",
    "unusual_sales_days": """date usual_sales verdict WHERE date > '2024-02-17'
        2024-02-18||no_baseline
        2024-02-19|0|spike
        2024-02-20|0|spike""",
    "sales_cube": """category revenue order_count customer_count WHERE rollup_level IN (3, 7)
        Office|110|2|1
        Tech|38|2|2
        |148|3|2""",
    "product_category_performance": """category total_revenue units line_count revenue_rank
        Office|117|12|3|1
        Tech|38|2|2|2""",
    "top_products_per_category": """category revenue_rank product_id revenue category_share
        Office|1|P1|117|1
        Tech|1|P2|38|1""",
    "monthly_category_growth": """category sales_month revenue previous_month month_growth
        Office|2024-01-01|10||
        Office|2024-02-01|100|10|9
        Tech|2024-01-01|38||""",
    "sales_at_list_price": """product_id line_count revenue list_value price_gap
        P1|2|110|130|20
        P2|2|38|40|2""",
    "orders_with_payments": """order_id payment_count balance main_method payment_state
        O1|2|0|Card|settled
        O2|0|20||unpaid
        O3|2|50|Cash|underpaid
        O4|0|5||unpaid""",
    "receivables_aging": """age_band order_count unpaid_count amount_owed
        up_to_30_days|2|1|55
        up_to_60_days|1|1|20""",
    "payment_method_mix": """payment_month payment_method payment_count received refunded
        2024-01-01|card|2|30|0
        2024-02-01|cash|2|60|10""",
    "payments_by_category": """category payment_method allocated_amount
        Office|Card|8.33333
        Tech|Card|16.6667
        Office| card|1.66667
        Tech| card|3.33333
        Office|Cash|60""",
    "customer_churn_risk": """customer_id order_days days_idle median_gap_days churn_risk
        C1|2|1|49|low
        C2|1|50||low
        C3|0|||never_ordered""",
    "customer_rfm_scores": """customer_id recency_score frequency_score spend_score
        C1|3|1|3
        C2|1|1|1""",
    "cohort_lifetime_value": """cohort_month month_no retention revenue value_per_customer
        2024-01-01|0|1|75|37.5
        2024-01-01|1|0.5|100|87.5
        2024-02-01|0|1|5|5""",
    "likely_duplicate_customers": """customer_id other_customer_id name_distance
        C1|C2|1""",
    "link_customer_accounts": """customer_id person_id account_count person_spend
        C1|C1|2|175
        C2|C1|2|175
        C3|C3|1|0""",
}
EXPECTED_BASKET_RESULTS = {
    "products_bought_together": """product_id other_product_id confidence lift WHERE pair_rank = 1
        A|B|1|1.25
        B|A|1|1.25
        C|A|0.375|0.46875""",
    "frequent_product_sets": """product_ids set_size order_count
        A,B|2|20""",
}


def as_text(value):
    if isinstance(value, float | Decimal):
        return f"{float(value):g}"
    return "" if value is None else str(value).removesuffix(" 00:00:00")


def compare(spark, job, folder, expected):
    header, *expected_rows = map(str.strip, expected.splitlines())
    columns, _, condition = header.partition(" WHERE ")
    actual_rows = (
        JOBS[job](spark, folder)
        .filter(condition or "true")
        .select(columns.split())
        .collect()
    )
    assert sorted("|".join(map(as_text, row)) for row in actual_rows) == sorted(
        expected_rows
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Return a comparison future per selected job, run concurrently to save time."""
    selected_tests = {item.name for item in request.session.items}
    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for tables, cases in (
            (make_shop_tables(), EXPECTED),
            (make_basket_tables(), EXPECTED_BASKET_RESULTS),
        ):
            folder = write_tables(tmp_path_factory.mktemp("shop"), tables)
            for job in (
                job for job in cases if f"test_job_by_hand[{job}]" in selected_tests
            ):
                futures[job] = pool.submit(compare, spark, job, folder, cases[job])
    return futures


@pytest.mark.parametrize("job", EXPECTED | EXPECTED_BASKET_RESULTS)
def test_job_by_hand(comparisons, job):
    comparisons[job].result()
