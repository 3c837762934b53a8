"""Test streaming queries against brute-force results, across restarts and micro-batch replays."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import generate_edge_case_tables, write_rows
from tests.comparison import collect_rows, count_rows_on_disk
from tests.exports import write_exports
from tillhouse.functions.times import utc_now
from tillhouse.layout import DAILY_SALES, PRODUCTS
from tillhouse.plans.dimensions import initialize_dimension
from tillhouse.plans.facts import ORDERS_WITHOUT_ID
from tillhouse.plans.intake import REJECTED_LINES
from tillhouse.plans.lineage import BatchStamp
from tillhouse.quality.contents import rows_per_delivery
from tillhouse.sources.feeds import schema_of
from tillhouse.streaming import alerts, batches, loads, payments, summaries

BATCH_CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 10, 1), datetime.max)


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=3)


@pytest.fixture
def orders(tables):
    return sorted(tables["src_orders"], key=itemgetter("arrived_at", "row_no"))


@pytest.fixture
def products(spark, warehouse, tables):
    """Initialize the product dimension and return its rows keyed by product ID."""
    source_rows = sorted(tables["src_products"], key=itemgetter("row_no"), reverse=True)
    products_df = spark.createDataFrame(source_rows, schema_of("src_products"))
    initialize_dimension(warehouse, PRODUCTS, products_df, BatchStamp())
    return {
        row["product_id"]: row for row in source_rows if row["product_id"] is not None
    }


@pytest.fixture
def finish(monkeypatch):
    """Yield a function that runs a streaming query to completion.

    The second micro-batch fails once, after its write but before its commit, forcing a replay.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("lost the cluster")

        return original_foreach_batch(writer, process_and_fail_once)

    def run_to_completion(start_query):
        try:
            start_query().awaitTermination()
        except StreamingQueryException as error:
            assert "lost the cluster" in str(error)
            start_query().awaitTermination()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    yield run_to_completion
    assert failed_batch_ids


@pytest.fixture
def replay(spark, warehouse, tmp_path, finish):
    """Return a function that writes source tables in batches and runs the query after each."""

    def run_in_batches(start_query, by="arrived_at", cutoffs=BATCH_CUTOFFS, **tables):
        for batch_index in range(len(cutoffs)):
            for name, rows in tables.items():
                batch_rows = [
                    row
                    for row in rows
                    if sum(row[by] > cutoff for cutoff in cutoffs) == batch_index
                ]
                write_rows(tmp_path / name / f"{batch_index}.parquet", name, batch_rows)
            streams = [
                batches.read_stream(spark, str(tmp_path / name), name)
                for name in tables
            ]
            resume_query = partial(start_query, warehouse, *streams)
            finish(resume_query)
        return resume_query

    return run_in_batches


def test_each_file_is_ingested_once(warehouse, tmp_path, finish):
    start_query = partial(
        loads.start_file_ingestion, warehouse, str(tmp_path / "landing")
    )
    write_exports(tmp_path, "landing/monday")
    finish(start_query)
    run_starts = [datetime.min, utc_now()]
    write_exports(tmp_path, "landing/tuesday", payments="tip,order_id\n1,O9\n1,2,3\n")
    finish(start_query)
    finish(start_query)

    counts = {
        name: warehouse.raw[name].read().count() for name in warehouse.raw.table_names()
    }
    assert counts == {
        "customers": 8,
        "products": 4,
        "orders": 10,
        "order_lines": 10,
        "payments": 4,
    }
    tipped_df = warehouse.raw["payments"].read().filter("tip IS NOT NULL")
    assert collect_rows(tipped_df, "order_id", "source_filename") == {
        ("O9", "payments.csv"): 1
    }
    assert warehouse.quarantine[REJECTED_LINES].read().count() == 1
    file_stats_df = rows_per_delivery(warehouse, run_starts).filter(
        "table_name = 'payments'"
    )
    assert collect_rows(
        file_stats_df, "run_no", "row_count", "distinct_ids"
    ) == Counter([(1, 3, 2), (2, 1, 1)])


def test_daily_sales_include_all_late_arriving_rows(warehouse, orders, replay):
    replay(summaries.start_daily_sales, src_orders=orders)
    sales, late_counts = Counter(), Counter()
    for order in filter(itemgetter("order_date"), orders):
        day = order["order_date"].date()
        sales[day] += order["total_amount"] or 0
        late_counts[day] += order["arrived_at"] - order["order_date"] > timedelta(
            hours=24
        )
    actual = collect_rows(
        warehouse.gold[DAILY_SALES].read(), "date", "total_sales", "late_rows"
    )
    assert actual == Counter((day, sales[day], late_counts[day]) for day in sales)


def test_orders_are_deduplicated_keeping_first_row(warehouse, orders, replay):
    replay(loads.start_new_orders, src_orders=orders)
    first_row_numbers = {
        order["order_id"]: order["row_no"] for order in reversed(orders)
    }
    del first_row_numbers[None]
    assert collect_rows(
        warehouse.curated["fact_orders"].read(), "order_id", "row_no"
    ) == Counter(first_row_numbers.items())
    null_id_rows = Counter(
        (order["row_no"],) for order in orders if order["order_id"] is None
    )
    assert (
        collect_rows(warehouse.quarantine[ORDERS_WITHOUT_ID].read(), "row_no")
        == null_id_rows
    )


def test_late_update_does_not_overwrite_newer_version(
    warehouse, tables, products, replay
):
    updates = tables["product_updates"]
    replay(partial(loads.start_edit_merge, source=PRODUCTS), product_updates=updates)
    for update in sorted(
        updates, key=lambda row: (row["modified_at"] or datetime.min, row["row_no"])
    ):
        if update["product_id"] is not None:
            products[update["product_id"]] = update
    actual = collect_rows(warehouse.curated["dim_products"].read(), *PRODUCTS.columns)
    assert actual == Counter(map(itemgetter(*PRODUCTS.columns), products.values()))


def test_order_line_is_counted_in_seven_sliding_windows(
    warehouse, tables, products, replay, monkeypatch
):
    monkeypatch.setattr(batches, "_BATCHES_BETWEEN_FOLDS", 1)
    replay(summaries.start_category_revenue, src_order_lines=tables["src_order_lines"])
    windows = defaultdict(list)
    for line in tables["src_order_lines"]:
        if product := products.get(line["product_id"]):
            for days in range(7):
                window_start = line["arrived_at"].date() - timedelta(days)
                windows[window_start, product["category"]].append(
                    line["line_total"] or 0
                )
    revenue_df = warehouse.gold[summaries.CATEGORY_REVENUE].read()
    assert collect_rows(
        revenue_df, "window_start", "category", "revenue", "line_count"
    ) == Counter(
        (*window, sum(totals), len(totals)) for window, totals in windows.items()
    )


def test_step_alerts_use_first_start_and_next_end_event(warehouse, tables, replay):
    calls = sorted(tables["log_calls"], key=itemgetter("call_no"))
    replay(
        alerts.start_step_alerts,
        by="call_no",
        cutoffs=(200, 400, 10**6),
        log_calls=calls,
    )
    starts, ends = {}, {}
    for call in calls:
        if call["call_type"] == "START":
            starts.setdefault(call["execution_id"], call)
        elif call["call_type"] == "END" and call["execution_id"] in starts:
            ends.setdefault(call["execution_id"], call)
    expected = dict.fromkeys(starts.keys() - ends.keys(), "never_ended")
    for execution_id, end in ends.items():
        if end["status"] == "FAILED":
            expected[execution_id] = "failed"
        elif end["called_at"] - starts[execution_id]["called_at"] > timedelta(
            seconds=300
        ):
            expected[execution_id] = "slow"
    actual = collect_rows(
        warehouse.audit[alerts.STEP_ALERTS].read(), "execution_id", "alert"
    )
    assert actual == Counter(expected.items())


@pytest.mark.usefixtures("at_scale")
def test_vip_alert_fires_once_per_customer(warehouse, orders, replay):
    replay(alerts.start_vip_alerts, src_orders=orders)
    amounts_by_customer = defaultdict(list)
    expected = {}
    for order in orders:
        customer_id = order["customer_id"]
        amounts = amounts_by_customer[order["customer_id"]]
        amounts.append(order["total_amount"] or 0)
        if customer_id is not None and sum(amounts) >= 1000:
            alert = (
                customer_id,
                order["row_no"],
                order["arrived_at"],
                sum(amounts),
                len(amounts),
            )
            expected.setdefault(customer_id, alert)
    assert collect_rows(warehouse.gold[alerts.VIP_ALERTS].read()) == Counter(
        expected.values()
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("in_order", [True, False])
def test_orders_join_payments_arriving_within_seven_days(
    warehouse, tables, orders, replay, in_order
):
    payment_rows = tables["src_payments"]
    orders += [
        row | {"order_id": "often sent", "row_no": row["row_no"] + 9000}
        for row in orders
    ]
    orders[:40] = [row | {"order_id": "often paid"} for row in orders[:40]]
    payment_rows = payment_rows + [
        row | {"order_id": "often paid"} for row in payment_rows[:60]
    ]
    payment_rows[:9] = [row | {"order_id": "often sent"} for row in payment_rows[:9]]
    orders[-1] = orders[-1] | {"arrived_at": datetime(1969, 12, 31)}
    streams = {"src_orders": orders, "src_payments": payment_rows}
    if in_order:
        replay(payments.start_payment_matching, **streams)
    else:
        round_robin_streams = {
            name: [r | {"n": n % 3} for n, r in enumerate(streams[name])]
            for name in streams
        }
        replay(
            payments.start_payment_matching,
            by="n",
            cutoffs=(0, 1, 2),
            **round_robin_streams,
        )

    table = warehouse.curated[payments.ORDER_PAYMENTS]
    expected = Counter()
    for order in orders:
        matches = [
            payment["arrived_at"]
            for payment in payment_rows
            if order["order_id"] is not None
            and payment["order_id"] == order["order_id"]
            and abs(payment["arrived_at"] - order["arrived_at"]) <= timedelta(hours=168)
        ]
        expected.update(
            (order["row_no"], arrived_at) for arrived_at in matches or [None]
        )
    assert collect_rows(table.read(), "row_no", "payment_arrived_at") == expected


@pytest.mark.parametrize(
    ("start", "name", "key"),
    [
        (loads.start_new_orders, "src_orders", "order_id"),
        (
            partial(loads.start_edit_merge, source=PRODUCTS),
            "product_updates",
            "product_id",
        ),
        (alerts.start_step_alerts, "log_calls", "execution_id"),
    ],
)
def test_small_batch_has_low_write_amplification(
    spark, warehouse, tmp_path, start, name, key
):
    def ingest_and_count_rows(row_numbers):
        rows = [
            {key: f"K{n}", "row_no": n, "call_no": n, "call_type": "START"}
            for n in row_numbers
        ]
        write_rows(tmp_path / name / f"{row_numbers[0]}.parquet", name, rows)
        start(
            warehouse, batches.read_stream(spark, str(tmp_path / name), name)
        ).awaitTermination()
        return count_rows_on_disk(warehouse.root.uri)

    count_before = ingest_and_count_rows(range(500))
    assert count_before >= 500 and 0 < ingest_and_count_rows([500]) - count_before <= 3
