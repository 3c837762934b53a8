"""Tests that incremental loads match a full rebuild, are idempotent, and recover from failures."""

from collections import Counter
from datetime import datetime

import pytest

from tests.comparison import collect_rows
from tests.exports import EXPORTS, write_exports
from tests.shuffles import get_shuffled_columns
from tillhouse.audit.trail import AuditTrail
from tillhouse.layout import (
    CUSTOMER_STATS,
    DAILY_SALES,
    EXTRACT,
    GOLD_AMOUNT_COLUMNS,
    SALES_WIDE,
)
from tillhouse.periods import LAST_HALF_YEAR, LAST_QUARTER
from tillhouse.plans import gold, jobs, marts
from tillhouse.plans.extract import extract_incremental
from tillhouse.plans.facts import load_facts, merge_order_corrections
from tillhouse.plans.intake import (
    DELIVERED_FILES,
    REJECTED_LINES,
    extract_landing_folder,
    extract_new_deliveries,
)
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.loads import run_delivery_load, run_full_load, run_incremental_load
from tillhouse.plans.run import LoadRun
from tillhouse.quality.contents import raw_column_fill, rows_per_arrival_day
from tillhouse.quality.jobs import lineage_check
from tillhouse.sources.feeds import filter_arrived_by, read_table, build_source_feeds
from tillhouse.sources.table import Table

NO_FILES = dict.fromkeys(EXPORTS)


def assert_gold_matches_rebuild(warehouse):
    star = marts.StarSchema.from_warehouse(warehouse)
    rebuilt_tables = {
        DAILY_SALES: marts.daily_summary(star.orders),
        SALES_WIDE: marts.sales_wide(star),
        CUSTOMER_STATS: marts.customer_stats(star.orders, star.customers),
    }
    for name, df in rebuilt_tables.items():
        assert collect_rows(warehouse.gold[name].read(), *df.columns) == collect_rows(
            df
        )


def get_stored_parts(warehouse):
    zones = (warehouse.raw, warehouse.curated, warehouse.gold)
    return [zone[name].parts for zone in zones for name in zone.table_names()]


def inject_append_failure(monkeypatch, table_path):
    original_append = Table.append

    def append_or_fail(table, *args, **kwargs):
        if table.location.uri.endswith(table_path):
            raise OSError("disk full")
        return original_append(table, *args, **kwargs)

    monkeypatch.setattr(Table, "append", append_or_fail)


def test_step_failures_do_not_lose_or_duplicate_rows(
    spark, warehouse, awkward_folder, monkeypatch
):
    feeds = build_source_feeds(spark, awkward_folder)
    run_incremental_load(warehouse, feeds, LAST_HALF_YEAR)
    for table_path in ("raw/payments", "curated/fact_payments"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            inject_append_failure(patch, table_path)
            run_incremental_load(warehouse, feeds, LAST_QUARTER)
    run_incremental_load(warehouse, feeds)

    for name in ("order_lines", "payments"):
        source_df = feeds[name]()
        for table in (warehouse.raw[name], warehouse.curated[f"fact_{name}"]):
            assert collect_rows(table.read(), *source_df.columns) == collect_rows(
                source_df
            )
        daily_counts = (
            rows_per_arrival_day(warehouse).filter(f"table_name = '{name}'").collect()
        )
        expected_counts = Counter(row.arrived_at.date() for row in source_df.collect())
        assert {
            row.arrival_day: row.row_count for row in daily_counts
        } == expected_counts
    assert_gold_matches_rebuild(warehouse)
    failures = AuditTrail(warehouse).log().filter("error_message = 'disk full'")
    assert set(collect_rows(failures, "process_name")) == {
        ("Extract_Source_to_Raw",),
        ("Load_Facts",),
    }

    parts_before = get_stored_parts(warehouse)
    run_incremental_load(warehouse, feeds)
    assert get_stored_parts(warehouse) == parts_before


def test_gold_refresh_reflects_corrected_and_reloaded_facts(warehouse, tmp_path):
    run_full_load(warehouse, write_exports(tmp_path))
    correction = warehouse.spark.sql("""
        SELECT 1L AS row_no, 'O1' AS order_id, 'C2' AS customer_id,
               timestamp_ntz '2024-08-01' AS order_date, order_date AS arrived_at
    """)
    merge_order_corrections(warehouse, correction, BatchStamp())
    gold.refresh_gold(LoadRun(warehouse))
    assert_gold_matches_rebuild(warehouse)

    raw_orders = warehouse.raw["orders"]
    raw_orders.replace(raw_orders.read().filter("order_id <> 'O4'"))
    load_facts(LoadRun(warehouse))
    gold.refresh_gold(LoadRun(warehouse))
    assert_gold_matches_rebuild(warehouse)


def test_gold_refresh_is_idempotent(warehouse, tmp_path):
    run_full_load(warehouse, write_exports(tmp_path))
    star = marts.StarSchema.from_warehouse(warehouse)
    stamp = BatchStamp()
    replayed_df = star.orders.filter("order_id = 'O1'")
    order_ids = gold.union_distinct_ids("order_id", replayed_df)
    customer_ids = gold.union_distinct_ids("customer_id", replayed_df)
    for _ in range(2):
        gold.refresh_daily_summary(warehouse, star.orders, replayed_df, stamp)
        gold.refresh_customer_stats(
            warehouse, star.orders, star.customers, customer_ids, stamp
        )
        gold.refresh_sales_wide(warehouse, star, order_ids, stamp)

    assert_gold_matches_rebuild(warehouse)
    batch_counts = (
        collect_rows(warehouse.gold[name].read(), "batch_id")
        for name in GOLD_AMOUNT_COLUMNS
    )
    assert [counts[(stamp.batch_id,)] for counts in batch_counts] == [1, 4, 1]


@pytest.mark.usefixtures("at_scale")
def test_large_refresh_rebuilds_only_affected_orders(spark, warehouse):
    df = spark.range(900).selectExpr(
        "string(id) AS order_id", "string(id % 7) AS member"
    )
    customers = spark.range(7).selectExpr("string(id) AS customer_id")
    orders = df.toDF("order_id", "customer_id")
    lines = df.toDF("order_id", "product_id")
    star = marts.StarSchema(customers, customers.toDF("product_id"), orders, lines, df)
    gold.publish(warehouse, SALES_WIDE, marts.sales_wide(star))

    affected_ids = gold.union_distinct_ids(
        "order_id", orders.filter("customer_id = '3'")
    )
    stamp = BatchStamp()
    gold.refresh_sales_wide(warehouse, star, affected_ids, stamp)
    wide_df = warehouse.gold[SALES_WIDE].read()
    actual = collect_rows(
        wide_df.selectExpr("order_id", f"batch_id = '{stamp.batch_id}'")
    )
    assert actual == Counter((str(number), number % 7 == 3) for number in range(900))


def test_small_product_dimension_is_not_shuffled_with_order_lines(warehouse, tmp_path):
    run_full_load(warehouse, write_exports(tmp_path))
    wide_df = marts.sales_wide(marts.StarSchema.from_warehouse(warehouse))
    assert get_shuffled_columns(wide_df) & {"line_total", "product_name"} == {
        "line_total"
    }


def test_interrupted_step_stays_started_and_does_not_advance_watermark(warehouse):
    def raise_interrupt():
        raise KeyboardInterrupt

    run = LoadRun(warehouse)
    with pytest.raises(KeyboardInterrupt):
        extract_incremental(run, {"orders": raise_interrupt})
    assert collect_rows(run.log(), "status", "end_time") == {("STARTED", None): 1}
    assert run.audit.watermark(EXTRACT) == datetime(1900, 1, 1)


def test_second_delta_extract_returns_no_rows(spark, warehouse, awkward_folder):
    assert not jobs.delta_extract(spark, awkward_folder, warehouse.root.uri).isEmpty()
    assert jobs.delta_extract(spark, awkward_folder, warehouse.root.uri).isEmpty()


def test_lineage_matches_audit_log_for_each_run(spark, awkward_folder):
    orders = read_table(spark, awkward_folder, "src_orders")
    initial_count = filter_arrived_by(orders, LAST_HALF_YEAR).count()
    first_run, second_run = (
        lineage_check(spark, awkward_folder).orderBy("run_no").collect()
    )

    assert (first_run.run_no, first_run.row_count, first_run.logged_rows) == (
        1,
        initial_count,
        initial_count,
    )
    assert (second_run.run_no, second_run.row_count) == (
        2,
        orders.count() - initial_count,
    )
    assert second_run.logged_rows == second_run.row_count
    assert first_run.batch_id != second_run.batch_id
    assert first_run.last_arrival <= LAST_HALF_YEAR < second_run.first_arrival


def test_deliveries_are_validated_and_merged_after_full_load(warehouse, tmp_path):
    initial_run = run_full_load(warehouse, write_exports(tmp_path))
    # Synthetic deliveries with deliberately malformed lines.
    files = NO_FILES | {
        "customers": "email,client_id,last_name,first_name,points\nz@example.com,C9,Zee,Zo,5\n",
        "orders": "order_id,customer_id,order_date,total_amount\n"
        'O1,C1,2024-01-01,999\nO6,C3,2024-04-01,tbd\n,C3,,1\nO7,C3,04/01/24,1\nO8,"C"3,,1\n\n',
        "order_lines": "order_id,quantity\nO6,1\n",
        "payments": "order_id,payment_amount\nO2,20\n",
        "notes": "anything\n",
    }
    write_exports(tmp_path, "landing/monday", **files)
    run_delivery_load(warehouse, str(tmp_path / "landing"))

    unaccepted_files = (
        warehouse.audit[DELIVERED_FILES].read().filter("verdict <> 'accepted'")
    )
    assert collect_rows(
        unaccepted_files, "file_name", "verdict", "missing_required"
    ) == Counter(
        [("order_lines.csv", "rejected", "product_id"), ("notes.csv", "ignored", None)]
    )
    assert collect_rows(
        warehouse.quarantine[REJECTED_LINES].read(), "row_no", "reason"
    ) == Counter([(4, "missing_id"), (5, "unreadable_order_date"), (6, "bad_quoting")])
    orders = warehouse.curated["fact_orders"].read().filter("order_id IN ('O1', 'O6')")
    assert collect_rows(orders, "order_id", "total_amount") == Counter(
        [("O1", 30), ("O6", None)]
    )
    assert_gold_matches_rebuild(warehouse)
    unchanged_df = (
        warehouse.gold[SALES_WIDE].read().filter(f"batch_id = '{initial_run.batch_id}'")
    )
    assert collect_rows(unchanged_df, "order_id") == {("O1",): 4}

    parts_before = get_stored_parts(warehouse)
    run_delivery_load(warehouse, str(tmp_path / "landing"))
    assert get_stored_parts(warehouse) == parts_before


def test_retried_delivery_load_ingests_files_exactly_once(
    warehouse, tmp_path, monkeypatch
):
    landing_folder = write_exports(tmp_path, products=None)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_append_failure(patch, "raw/payments")
        run_delivery_load(warehouse, landing_folder)
    run_delivery_load(warehouse, landing_folder)
    assert [df.count() for df in marts.StarSchema.from_warehouse(warehouse)] == [
        3,
        0,
        5,
        5,
        3,
    ]


def test_deliveries_do_not_advance_source_table_watermark(warehouse, tmp_path):
    run = LoadRun(warehouse)
    run.audit.set_watermark(EXTRACT, LAST_QUARTER)
    extract_new_deliveries(run, write_exports(tmp_path))
    assert run.audit.watermark(EXTRACT) == LAST_QUARTER


def test_extract_landing_folder_overwrites_data_and_schema(warehouse, tmp_path):
    extract_landing_folder(LoadRun(warehouse), write_exports(tmp_path))
    files = NO_FILES | {"payments": "order_id,batch_id,a.b\nO1,mine,NA\nO2,1,2,3\n"}
    run = LoadRun(warehouse)
    extract_landing_folder(run, write_exports(tmp_path, "later", **files))

    payments = warehouse.raw["payments"].read()
    assert collect_rows(payments, "order_id", "batch_id_src", "`a.b`") == {
        ("O1", "mine", None): 1
    }
    assert "till" not in payments.columns
    assert ("payments", "batch_id", 1, 1, 4) in collect_rows(raw_column_fill(warehouse))
    assert len(run.skipped_files) == 4
    assert collect_rows(run.log(), "rows_processed") == {(1,): 1}
