"""Test data-driven watermarks, repair operations and the write cost of small incremental loads."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from tests.awkward import write_rows
from tests.comparison import collect_rows, count_rows_on_disk
from tests.test_incremental_loads import assert_gold_matches_rebuild, get_stored_parts
from tillhouse.audit.sources import SourceWatermarkStore
from tillhouse.audit.trail import AuditTrail
from tillhouse.layout import EXTRACT, GOLD_AMOUNT_COLUMNS, LOAD_FACTS, SALES_WIDE
from tillhouse.periods import LAST_MONTH
from tillhouse.plans import repairs
from tillhouse.plans.extract import extract_incremental
from tillhouse.plans.facts import append_facts
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.lineage import BatchStamp
from tillhouse.plans.loads import run_incremental_load
from tillhouse.plans.run import LoadRun
from tillhouse.plans.views import create_gold_views
from tillhouse.quality.verification import diff_against_source
from tillhouse.sources.feeds import build_source_feeds
from tillhouse.sources.upkeep import tidy


def march_date(day):
    return datetime(2024, 3, day)


def make_sale(order_id, day):
    """Return the rows for one order, its line item and its payment, keyed by source table."""
    amounts = dict.fromkeys(
        ("total_amount", "line_total", "payment_amount"), Decimal(day)
    )
    row = dict(
        order_id=order_id, customer_id="C1", product_id="P1", row_no=day, **amounts
    )
    row |= {"order_date": march_date(day), "arrived_at": march_date(day)}
    return dict.fromkeys(("src_orders", "src_order_lines", "src_payments"), [row])


def make_edit(day, **values):
    return [
        dict(
            row_no=day,
            modified_at=march_date(day),
            arrived_at=march_date(day),
            **values,
        )
    ]


@pytest.fixture
def deliver(tmp_path):
    """Adds a file to source tables. At first they hold a customer, a product and two sales."""
    file_numbers = count()

    def append_files(**tables):
        for name, rows in tables.items():
            write_rows(
                tmp_path / f"{name}.parquet" / f"{next(file_numbers)}.parquet",
                name,
                rows,
            )

    append_files(
        src_customers=make_edit(1, customer_id="C1"),
        src_products=make_edit(1, product_id="P1"),
    )
    append_files(customer_updates=[], product_updates=[], **make_sale("O1", 1))
    append_files(**make_sale("O2", 5))
    return append_files


@pytest.fixture
def feeds(spark, tmp_path, deliver):
    return build_source_feeds(spark, str(tmp_path))


@pytest.fixture
def first(warehouse, feeds):
    return run_incremental_load(warehouse, feeds)


def test_lagging_source_loses_no_rows(warehouse, feeds, deliver):
    deliver(src_orders=make_sale("O3", 20)["src_orders"])
    extract_incremental(LoadRun(warehouse), feeds)
    deliver(src_payments=make_sale("O3", 6)["src_payments"])
    for _ in range(2):
        extract_incremental(LoadRun(warehouse), feeds)
    payments = warehouse.raw["payments"].read().collect()
    assert sorted(row.order_id for row in payments) == ["O1", "O2", "O3"]

    AuditTrail(warehouse).set_watermark(EXTRACT, datetime(2030, 1, 1))
    assert repairs.repair_watermarks(warehouse)["payments"] == (
        datetime(2030, 1, 1),
        march_date(6),
    )
    assert SourceWatermarkStore(warehouse).marks["orders"].watermark == march_date(20)


def test_rewinding_watermarks_creates_no_duplicates(warehouse, feeds, first):
    for step, watermark in [
        (EXTRACT, march_date(2)),
        (LOAD_FACTS, None),
        (EXTRACT, None),
    ]:
        first.audit.set_watermark(step, watermark)
        run = run_incremental_load(warehouse, feeds)
        assert diff_against_source(warehouse, feeds).isEmpty()
    assert collect_rows(warehouse.raw["payments"].read(), "batch_id") == {
        (run.batch_id,): 2
    }
    assert_gold_matches_rebuild(warehouse)


def test_wide_table_is_rewritten_only_when_update_affects_its_columns(
    warehouse, feeds, deliver, first
):
    wide_table = warehouse.gold[SALES_WIDE]
    price = Decimal(9)
    parts_before = wide_table.parts
    deliver(customer_updates=make_edit(6, customer_id="C1", phone="5"))
    deliver(product_updates=make_edit(6, product_id="P1", unit_price=price))
    run_incremental_load(warehouse, feeds)
    assert wide_table.parts == parts_before

    deliver(
        product_updates=make_edit(7, product_id="P1", unit_price=price, brand="Acme")
    )
    run_incremental_load(warehouse, feeds)
    assert collect_rows(wide_table.read(), "brand") == {("Acme",): 2}

    create_gold_views(warehouse, "revised")
    new_session = warehouse.spark.newSession()
    for name in GOLD_AMOUNT_COLUMNS:
        assert collect_rows(new_session.table(f"revised.{name}")) == collect_rows(
            warehouse.gold[name].read()
        )


def test_unchanged_gold_rows_keep_batch_id_after_compacting_small_appends(
    warehouse, first
):
    payments_table = warehouse.curated["fact_payments"]
    unrelated_df = BatchStamp().curated(warehouse.spark.sql("SELECT 'O9' AS order_id"))
    for _ in range(40):
        payments_table.append(unrelated_df)
    tidy(payments_table)
    assert len(payments_table.parts) == 2
    refresh_gold(LoadRun(warehouse))
    for name in GOLD_AMOUNT_COLUMNS:
        assert collect_rows(warehouse.gold[name].read(), "batch_id").keys() == {
            (first.batch_id,)
        }


def test_daily_increment_writes_and_logs_only_changed_rows(
    spark, warehouse, retail_folder
):
    feeds = build_source_feeds(spark, retail_folder)
    run_incremental_load(warehouse, feeds, LAST_MONTH)
    count_before = count_rows_on_disk(warehouse.root.uri)
    run = run_incremental_load(warehouse, feeds, LAST_MONTH + timedelta(days=1))
    assert count_rows_on_disk(warehouse.root.uri) - count_before < count_before / 100
    assert_gold_matches_rebuild(warehouse)

    batch_counts = (
        collect_rows(warehouse.gold[name].read(), "batch_id")
        for name in GOLD_AMOUNT_COLUMNS
    )
    logged_counts = dict(
        collect_rows(run.log(), "process_name", "rows_processed").keys()
    )
    assert (
        logged_counts["Aggregate_Gold"]
        == sum(counts[run.batch_id,] for counts in batch_counts)
        > 0
    )
    assert logged_counts["Load_Dimensions"] < logged_counts["Extract_Source_to_Raw"]


def test_load_after_reload_neither_duplicates_nor_skips_rows(
    warehouse, feeds, deliver, first
):
    deliver(**make_sale("O3", 8))
    deliver(**make_sale("O4", 12))
    repairs.reload_period(warehouse, feeds, march_date(2), march_date(5))
    repairs.reload_period(warehouse, feeds, march_date(10))
    run_incremental_load(warehouse, feeds)
    assert diff_against_source(warehouse, feeds).isEmpty()
    payments_df = warehouse.curated["fact_payments"].read()
    assert collect_rows(
        payments_df.filter(payments_df.batch_id == first.batch_id), "order_id"
    ) == {("O1",): 1}
    assert_gold_matches_rebuild(warehouse)


@pytest.mark.parametrize("is_stopped", [False, True])
def test_reload_drops_deleted_orders_and_rebuilds_unaffected_orders_only_after_failure(
    warehouse, feeds, deliver, first, monkeypatch, is_stopped
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    deliver(**make_sale("O3", 4))
    feeds_without_o2 = {
        name: partial(feed().where, "order_id <> 'O2'") for name, feed in feeds.items()
    }
    if is_stopped:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr("tillhouse.plans.gold.sales_wide", raise_disk_full)
            repairs.reload_period(warehouse, feeds_without_o2, march_date(2))
    run = repairs.reload_period(warehouse, feeds_without_o2, march_date(2))

    assert_gold_matches_rebuild(warehouse)
    batch_ids = dict(
        collect_rows(warehouse.gold[SALES_WIDE].read(), "order_id", "batch_id").keys()
    )
    assert batch_ids == {
        "O1": (run if is_stopped else first).batch_id,
        "O3": run.batch_id,
    }


def test_rollback_is_idempotent_and_batch_is_not_reloaded(
    warehouse, feeds, deliver, first
):
    deliver(
        customer_updates=make_edit(6, customer_id="C1", city="Bad")
        + make_edit(7, customer_id="C2")
    )
    deliver(**make_sale("O3", 8))
    bad_run = run_incremental_load(warehouse, feeds)
    repairs.roll_back_extraction(warehouse, bad_run.batch_id)

    parts_before = get_stored_parts(warehouse)
    repairs.roll_back_extraction(warehouse, bad_run.batch_id)
    assert get_stored_parts(warehouse) == parts_before
    run_incremental_load(warehouse, feeds)
    customers_df = warehouse.curated["dim_customers"].read()
    assert collect_rows(customers_df, "customer_id", "city") == {("C1", None): 1}
    wide_df = warehouse.gold[SALES_WIDE].read()
    assert collect_rows(wide_df, "order_id", "city").keys() == {
        ("O1", None),
        ("O2", None),
    }
    assert warehouse.raw["orders"].read().count() == 2


def test_rollback_does_not_rewrite_other_extractions(warehouse, feeds, deliver):
    extract_incremental(LoadRun(warehouse), feeds)
    deliver(**make_sale("O3", 8))
    extract_incremental(bad_run := LoadRun(warehouse), feeds)
    for _ in range(2):
        bad_run.audit.set_watermark(LOAD_FACTS, None)
        append_facts(LoadRun(warehouse))
    run_incremental_load(warehouse, feeds)
    payments_table = warehouse.curated["fact_payments"]
    retained_part, _ = payments_table.parts
    repairs.roll_back_extraction(warehouse, bad_run.batch_id)
    assert payments_table.parts == [retained_part]
    assert collect_rows(payments_table.read(), "order_id") == {("O1",): 1, ("O2",): 1}


def test_rollback_rewrites_only_affected_orders(warehouse, feeds, deliver):
    p2_sale = {
        name: [row | {"product_id": "P2"}]
        for name, (row,) in make_sale("O3", 4).items()
    }
    deliver(src_products=make_edit(2, product_id="P2"), **p2_sale)
    first_run = run_incremental_load(warehouse, feeds)
    deliver(
        product_updates=make_edit(6, product_id="P2", brand="Bad"), **make_sale("O4", 8)
    )
    deliver(src_payments=make_sale("O2", 7)["src_payments"])
    run = repairs.roll_back_extraction(
        warehouse, run_incremental_load(warehouse, feeds).batch_id
    )

    assert_gold_matches_rebuild(warehouse)
    batch_ids = dict(
        collect_rows(warehouse.gold[SALES_WIDE].read(), "order_id", "batch_id").keys()
    )
    assert batch_ids == {
        "O1": first_run.batch_id,
        "O2": run.batch_id,
        "O3": run.batch_id,
    }
