"""Tests for the full load, from five hand-written exports to gold. All personal data is synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import collect_rows
from tests.exports import EXPORTS, write_exports
from tillhouse import Warehouse
from tillhouse.audit.trail import AuditTrail
from tillhouse.audit.watermarks import with_watermark_check
from tillhouse.layout import CUSTOMER_STATS, DAILY_SALES, SALES_WIDE, STEPS
from tillhouse.operators.frames import MissingColumnsError
from tillhouse.plans.lineage import RAW_LINEAGE
from tillhouse.plans.loads import run_full_load
from tillhouse.plans.marts import WIDE_COLUMNS, StarSchema
from tillhouse.quality.totals import control_totals
from tillhouse.quality.verification import row_count_reconciliation, verify
from tillhouse.reports.products import category_performance
from tillhouse.reports.sales import cube
from tillhouse.reports.stored import STORED_REPORTS
from tillhouse.sources.table import MissingTableError


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("load")
    return run_full_load(Warehouse(spark, folder / "warehouse"), write_exports(folder))


def get_step_outcomes(warehouse):
    log = AuditTrail(warehouse).log().orderBy("start_time")
    return [(entry.status, entry.rows_processed) for entry in log.collect()]


def test_each_step_logs_row_count_and_saves_watermark(run):
    assert get_step_outcomes(run.warehouse) == [
        ("SUCCESS", count) for count in (19, 5, 13, 10)
    ]
    watermarks = collect_rows(run.audit.watermarks(), "process_name", "last_batch_id")
    assert watermarks == Counter((step.name, run.batch_id) for step in STEPS)


def test_all_thirteen_tables_have_batch_id(run):
    zones = (run.warehouse.raw, run.warehouse.curated, run.warehouse.gold)
    tables = [zone[name].read() for zone in zones for name in zone.table_names()]
    assert [set(collect_rows(df, "batch_id")) for df in tables] == [
        {(run.batch_id,)}
    ] * 13


def test_raw_keeps_unknown_columns_and_adds_lineage(run):
    payments = run.warehouse.raw["payments"].read()
    assert payments.columns[3:] == ["till", *RAW_LINEAGE]
    assert set(collect_rows(payments, *RAW_LINEAGE[2:])) == {
        ("CSV_Source", "payments.csv")
    }
    assert "till" in run.warehouse.curated["fact_payments"].read().columns


def test_dimension_deduplication_keeps_first_row_in_file(run):
    customers = run.warehouse.curated["dim_customers"].read()
    assert collect_rows(customers, "customer_id", "city", "segment") == Counter(
        [
            ("C1", "Tulsa", "Consumer"),
            ("C2", 'Reno, "Old" Town', None),
            ("C3", "Provo", "Corporate"),
        ]
    )


def test_daily_summary_excludes_undated_orders(run):
    daily_df = run.warehouse.gold[DAILY_SALES].read()
    assert collect_rows(daily_df, "date", "total_sales", "total_orders") == Counter(
        [(date(2024, 1, 1), 50, 2), (date(2024, 1, 2), 0, 1), (date(2024, 1, 3), 10, 1)]
    )


def test_wide_table_repeats_lines_per_payment_and_keeps_unpaid_lines(run):
    wide_df = run.warehouse.gold[SALES_WIDE].read()
    assert wide_df.columns == [*WIDE_COLUMNS, "batch_id", "aggregation_timestamp"]
    assert collect_rows(wide_df, "order_id", "status", "payment_method") == {
        ("O1", "Shipped", "Card"): 2,
        ("O1", "Shipped", "Voucher"): 2,
        ("O2", "Pending", None): 1,
    }


def test_customer_stats_cover_known_customers_with_orders(run):
    stats = run.warehouse.gold[CUSTOMER_STATS].read()
    assert collect_rows(
        stats, "customer_id", "last_order", "total_spend", "orders_count"
    ) == Counter(
        [
            ("C1", datetime(2024, 1, 2), 30, 2),
            ("C2", datetime(2024, 1, 1, 23, 59, 59), 25, 2),
        ]
    )


def test_verification_reports_undated_order_as_mismatch(run):
    row_counts = {}
    result = verify(
        run.warehouse, show=lambda title, df: row_counts.update({title: df.count()})
    )
    assert tuple(result.first()) == (
        60,
        65,
        5,
        "MISMATCH",
        "Aggregate_Gold",
        "SUCCESS",
        4,
    )
    assert row_counts == {
        "gold.sales_summary_daily": 3,
        "gold.reporting_sales_wide": 5,
        "gold.reporting_customer_stats": 2,
        "latest steps": 4,
        "watermarks": 4,
    }


def test_only_deduplication_removes_rows(run):
    results = collect_rows(
        row_count_reconciliation(run.warehouse), "verdict", "difference"
    )
    assert results == {("MATCHED", 0): 4, ("DEDUPLICATED", 1): 1}


def test_reports_run_on_stored_star_schema(run):
    star = StarSchema.from_warehouse(run.warehouse)
    ranking = category_performance(star.lines, star.products)
    assert collect_rows(
        ranking, "category", "total_revenue", "revenue_rank"
    ) == Counter([("Electronics", 40, 1), ("Office Supplies", 20, 2)])
    assert tuple(cube(star).filter("rollup_level = 7").first()) == (
        7,
        None,
        None,
        None,
        50,
        2,
        2,
    )


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_each_stored_report_runs_after_full_load(run, name):
    expect_empty = name in ("products_bought_together", "error_signatures")
    assert bool(STORED_REPORTS[name](run.warehouse).collect()) != expect_empty


def test_rerun_completes_load_after_missing_file_failure(
    run, warehouse, tmp_path, caplog
):
    with pytest.raises(MissingTableError):
        run_full_load(warehouse, write_exports(tmp_path, payments=None))
    assert "skipping payments.csv" in caplog.text
    assert get_step_outcomes(warehouse) == [
        ("SUCCESS", 16),
        ("SUCCESS", 5),
        ("FAILED", 0),
    ]
    assert warehouse.curated.table_names() == ["dim_customers", "dim_products"]
    assert not warehouse.gold.exists()
    audit = AuditTrail(warehouse)
    steps = with_watermark_check(audit.log(), audit.watermarks())
    assert collect_rows(steps, "status", "watermark_set") == {
        ("SUCCESS", True): 2,
        ("FAILED", False): 1,
    }

    run_full_load(warehouse, write_exports(tmp_path))
    assert len(get_step_outcomes(warehouse)) == 7
    zones = ("raw", "curated", "gold")
    expected_totals = collect_rows(control_totals(run.warehouse, *zones))
    assert collect_rows(control_totals(warehouse, *zones)) == expected_totals


def test_totals_of_max_amounts_do_not_overflow(warehouse, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    orders = (
        "order_id,customer_id,order_date,total_amount\n"
        + f"O1,C1,2024-01-01,{max_amount}\n" * 2
    )
    run_full_load(warehouse, write_exports(tmp_path, orders=orders))
    totals = collect_rows(control_totals(warehouse, "gold"), "table_name", "amount")
    assert (DAILY_SALES, max_amount * 2) in totals


def test_require_all_fails_fast_on_missing_file(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="payments.csv"):
        run_full_load(
            warehouse, write_exports(tmp_path, payments=None), require_all=True
        )
    assert get_step_outcomes(warehouse) == [("FAILED", 0)]
    assert not warehouse.raw.exists()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_date_fails_fact_step(warehouse, tmp_path, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    orders = EXPORTS["orders"].replace("2024-01-03 12:00:00", "2024-02-30")
    with pytest.raises(Exception, match="unreadable order_date: 2024-02-30"):
        run_full_load(warehouse, write_exports(tmp_path, orders=orders))

    audit = AuditTrail(warehouse)
    failure = audit.log().filter("status = 'FAILED'").first()
    assert failure.process_name == "Load_Facts"
    assert "unreadable order_date" in failure.error_message.splitlines()[0]
    assert set(collect_rows(audit.watermarks(), "process_name")) == {
        (step.name,) for step in STEPS[:2]
    }


def test_unclosed_quote_fails_extract_step(warehouse, tmp_path):
    with pytest.raises(ValueError, match="orders.csv: a quote is left open"):
        malformed_orders = EXPORTS["orders"].replace("Shipped,30.00", '"Shipp')
        run_full_load(warehouse, write_exports(tmp_path, orders=malformed_orders))
    assert collect_rows(AuditTrail(warehouse).log(), "status") == {("FAILED",): 1}


def test_missing_id_column_fails_dimension_step(warehouse, tmp_path):
    customers = EXPORTS["customers"].replace("customer_id", "account")
    with pytest.raises(MissingColumnsError, match="customer_id"):
        run_full_load(warehouse, write_exports(tmp_path, customers=customers))
    assert get_step_outcomes(warehouse) == [("SUCCESS", 19), ("FAILED", 0)]


def test_load_supports_column_aliases_numeric_coercion_and_custom_date_format(
    warehouse, tmp_path
):
    orders = "order_id,Client_ID,order_date,total_amount\n"
    orders += "O1,C1,31/01/2024,abc\nO2,C1,31/01/2024,2.5"
    folder = write_exports(tmp_path, orders=orders)
    with pytest.raises(Exception, match="unreadable total_amount: abc"):
        run_full_load(warehouse, folder)

    run_full_load(warehouse, folder, coerce=True, time_format="dd/MM/yyyy")
    daily_df = warehouse.gold[DAILY_SALES].read()
    assert collect_rows(daily_df, "date", "total_sales") == {
        (date(2024, 1, 31), Decimal("2.50")): 1
    }
    assert set(collect_rows(warehouse.gold[SALES_WIDE].read(), "status")) == {
        ("Active",)
    }
