"""End-to-end CLI tests covering typical operator workflows."""

import shlex
from itertools import product

import pytest

from tests.awkward import generate_edge_case_tables, write_rows
from tests.comparison import collect_rows
from tests.exports import EXPORTS, write_exports
from tillhouse.cli import main
from tillhouse.plans.marts import StarSchema


@pytest.fixture
def tillhouse(spark, warehouse, capsys):
    """Provide a CLI runner for the test warehouse that checks the exit code and returns stdout without spaces."""

    def run(command, exit_code=0):
        assert (
            main([*shlex.split(command), "--warehouse", warehouse.root.uri], spark)
            == exit_code
        )
        return capsys.readouterr().out.replace(" ", "")

    return run


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["verify"], "error: no such table"),
        (["load", "--source", "nowhere"], "error: no such folder: nowhere"),
        (["sql", "gold", "SELECT nope"], "error: [UNRESOLVED_COLUMN"),
    ],
)
def test_common_errors_print_one_line_message(
    spark, warehouse, capsys, command, message
):
    assert main([*command, "--warehouse", warehouse.root.uri], spark) == 1
    assert capsys.readouterr().err.splitlines()[-1].startswith(message)


def test_load_then_query_and_publish(spark, tillhouse, tmp_path):
    load_command = f"load --source {write_exports(tmp_path)} --standard-names"
    assert "|Aggregate_Gold|SUCCESS|10|" in tillhouse(load_command)
    assert "|C2|Bo|Kim|" in tillhouse("show curated dim_customers")
    assert "|1|2024-01-01|50.00|2|2|" in tillhouse("report top_sales_days")
    assert "|60.00|65.00|5.00|MISMATCH|" in tillhouse("verify", exit_code=3)
    assert "|gold|reporting_sales_wide|ok|5|19|3|" in tillhouse("inspect")
    assert "|P2|Cable|" in tillhouse("show curated dim_products")

    statement = "SELECT order_id FROM fact_orders WHERE total_amount > :least AND status = :status"
    output = tillhouse(
        f"sql curated '{statement}' --param least=9.5 --param status=Shipped"
    )
    assert {line for line in output.split() if line.startswith("|O")} == {
        "|O1|",
        "|O4|",
    }
    assert "|Load_Facts|2024-01-0200:00:00|NULL|" in tillhouse(
        "watermark Load_Facts 2024-01-02"
    )
    assert "|007|" in tillhouse("sql gold 'SELECT :id' --param id=007")

    tillhouse(f"run zone_sql --source {tmp_path}", exit_code=1)
    assert "CREATEORREPLACEVIEW`shop`.`reporting_sales_wide`" in tillhouse(
        "publish shop"
    )
    assert spark.newSession().table("shop.reporting_sales_wide").count() == 5


def test_load_deliveries_then_verify_and_compact(tillhouse, tmp_path):
    dated_orders = EXPORTS["orders"].replace("O5,C2,,", "O5,C2,2024-01-05,")
    landing_dir = write_exports(
        tmp_path, orders=dated_orders, payments="payment_amount\n5\n"
    )
    assert "|rejected|payments.csv|order_id|1|" in tillhouse(
        f"deliveries --source {landing_dir}"
    )
    assert "|MATCHED|" in tillhouse("verify")
    assert "fact_orders/_versions/0000000001.json" in tillhouse(
        "compact curated fact_orders"
    )


def test_job_saves_table_and_writes_output(spark, tillhouse, awkward_folder, tmp_path):
    tillhouse(
        f"run sales_summary_daily --source {awkward_folder} --output {tmp_path}/out"
    )
    day_count = spark.read.parquet(f"{tmp_path}/out").count()
    assert f"|{day_count}|" in tillhouse(
        "sql gold 'SELECT count(*) FROM sales_summary_daily'"
    )


def test_job_accepts_cutoff_override(tillhouse, awkward_folder):
    command = f"run reconcile_daily_sales --source {awkward_folder} --rows 999"
    assert "not_in_gold" in tillhouse(command)
    assert "not_in_gold" not in tillhouse(f"{command} --cutoff 2030-01-01")


def test_stream_processes_backlog_in_micro_batches(tillhouse, warehouse, tmp_path):
    for order_id in ("O1", "O2"):
        path = tmp_path / "src_orders.parquet" / f"{order_id}.parquet"
        write_rows(path, "src_orders", [{"order_id": order_id}])
    tillhouse(f"stream new_orders --source {tmp_path} --files-per-batch 1")
    assert (
        warehouse.curated["fact_orders"].read().select("batch_id").distinct().count()
        == 2
    )


def test_every_order_is_matched_or_unpaid_regardless_of_file_order(
    tillhouse, warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    for name, part in product(("src_orders", "src_payments"), range(2)):
        write_rows(
            tmp_path / f"{name}.parquet" / f"{part}.parquet",
            name,
            tables[name][part::2],
        )
    tillhouse(f"stream order_payments --source {tmp_path} --files-per-batch 1")
    outcomes = collect_rows(
        warehouse.curated["order_payments"].read(), "row_no", "is_matched"
    )
    assert sorted(n for n, _ in outcomes) == sorted(
        row["row_no"] for row in tables["src_orders"]
    )


def test_watch_and_deliveries_together_ingest_each_file_exactly_once(
    tillhouse, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    schema_drift_csv = "Order_No,amount\nO2,20\n"
    write_exports(landing_dir, "monday")
    tillhouse(f"watch --source {landing_dir}")
    write_exports(
        landing_dir,
        "tuesday",
        **dict.fromkeys(EXPORTS) | {"payments": schema_drift_csv},
    )
    assert "|rejected|payments.csv|order_id|1|" in tillhouse(
        f"deliveries --source {landing_dir}"
    )
    assert [df.count() for df in StarSchema.from_warehouse(warehouse)] == [
        3,
        2,
        5,
        5,
        3,
    ]

    rename_args = (
        "--rename order_no=order_id --rename payments.csv:amount=payment_amount"
    )
    for command in ("deliveries", "watch"):
        tillhouse(f"{command} --source {landing_dir} {rename_args}")
    for table in (warehouse.raw["payments"], warehouse.curated["fact_payments"]):
        assert sorted(row.payment_amount for row in table.read().collect()) == [
            5,
            10,
            20,
            25,
        ]
