"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tillhouse.cli import JOBS
from tillhouse.periods import LAST_MONTH
from tillhouse.sources.feeds import filter_arrived_after, read_table

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def plan_of(spark, retail_folder, capsys):
    def explain(job):
        job(spark, retail_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("recent_steps", 0),
        ("run_outcomes", 1),
        ("approx_best_sellers", 1),
        ("orders_with_payments", 2),
        ("order_total_mismatches", 2),
        ("top_sales_days", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(JOBS[name]), re.MULTILINE))
        == shuffles
    )


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of(JOBS["monthly_category_growth"])
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,product_id:string,line_total:decimal(18,2)",
        "row_no:bigint,product_id:string,category:string",
        "row_no:bigint,order_id:string,order_date:timestamp_ntz",
    }


def test_watermark_filter_is_pushed_down_to_scan(plan_of):
    def read_incremental_orders(spark, folder):
        return filter_arrived_after(read_table(spark, folder, "src_orders"), LAST_MONTH)

    assert "GreaterThan(arrived_at,2024-12-01" in plan_of(read_incremental_orders)


def test_raw_line_is_split_only_once(plan_of):
    assert plan_of(JOBS["coerce_numbers"]).count("split(line_text") == 1


@pytest.mark.parametrize(
    "name", ["sales_wide_chosen_columns", "wide_total_bridge", "orphan_records"]
)
def test_large_joins_avoid_broadcasts_cartesian_products_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan_of(JOBS[name]))


def test_fact_tables_are_not_broadcast_even_below_threshold(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    joins = re.findall(
        r"^\(\d+\) (\w+Join)", plan_of(JOBS["sales_wide_chosen_columns"]), re.M
    )
    assert sorted(joins) == ["BroadcastHashJoin"] * 2 + ["SortMergeJoin"] * 2
