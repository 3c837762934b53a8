"""Load, verify, inspect and query a retail warehouse."""

import inspect
import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audit import jobs as audit_jobs
from tillhouse.audit.sources import SourceWatermarkStore
from tillhouse.audit.trail import AuditTrail
from tillhouse.deliveries import jobs as delivery_jobs
from tillhouse.layout import (
    CUSTOMERS,
    DAILY_SALES,
    EXTRACT,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STEPS,
    ZONES,
)
from tillhouse.models import jobs as model_jobs
from tillhouse.operators.frames import MissingColumnsError
from tillhouse.plans import jobs as load_jobs
from tillhouse.plans import repairs, views
from tillhouse.plans.intake import DELIVERED_FILES, Checks
from tillhouse.plans.loads import run_delivery_load, run_full_load, run_incremental_load
from tillhouse.plans.run import LoadRun
from tillhouse.quality import jobs as quality_jobs
from tillhouse.quality import verification
from tillhouse.quality.inspection import build_inventory, preview, print_table
from tillhouse.reports import jobs as report_jobs
from tillhouse.reports.stored import STORED_REPORTS
from tillhouse.session import build_session
from tillhouse.sources.csv_records import MalformedCsvError
from tillhouse.sources.feeds import build_source_feeds, table_path
from tillhouse.sources.landing import Rename
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import MissingTableError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, loads, payments, summaries
from tillhouse.streaming.batches import read_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        load_jobs,
        delivery_jobs,
        audit_jobs,
        quality_jobs,
        report_jobs,
        model_jobs,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_STEPS = {step.name: step for step in STEPS}


class UsageError(ValueError):
    """Raised when a command is asked to perform an unsupported or unsafe operation."""


# Reported as a one-line message, without a traceback.
_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    MissingTableError,
    UsageError,
)


def _print_steps(run: LoadRun) -> None:
    steps_df = (
        run.log()
        .orderBy("start_time")
        .select("process_name", "status", "rows_processed")
    )
    print_table(f"batch {run.batch_id}", steps_df)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Run a full load, overwriting the warehouse tables from the five CSV exports in a folder."""
    run = run_full_load(
        warehouse,
        args.source,
        coerce=args.coerce,
        require_all=args.require_all,
        standard_names=args.standard_names,
        time_format=args.time_format,
    )
    _print_steps(run)


def _update(warehouse: Warehouse, args: Namespace) -> None:
    """Load what has arrived in a folder of source tables since the last run."""
    feeds = build_source_feeds(warehouse.spark, args.source)
    _print_steps(run_incremental_load(warehouse, feeds, args.until))


def _deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Validate and load new files from a landing folder."""
    run = run_delivery_load(warehouse, args.source, args.rename)
    _print_steps(run)
    if (file_log := warehouse.audit[DELIVERED_FILES]).exists():
        files_df = file_log.read().filter(F.col("batch_id") == run.batch_id)
        verdicts_df = files_df.groupBy(
            "verdict", "file_name", "missing_required"
        ).count()
        print_table("new files", verdicts_df.orderBy(F.desc("verdict"), "file_name"))


def _verify(warehouse: Warehouse, _: Namespace) -> int:
    """Reconcile gold against curated and show the audit tables. Exit with code 3 on a mismatch."""
    result_df = verification.verify(warehouse)
    if warehouse.raw[ORDERS.name].exists():
        print_table(
            "lineage of raw orders", verification.lineage_by_run(warehouse, ORDERS.name)
        )
    print_table("sales", result_df)
    if result_df.first().verdict == verification.MATCHED:
        return 0
    stored_dfs = (
        warehouse.gold[DAILY_SALES].read(),
        warehouse.curated[ORDERS.curated].read(),
    )
    print_table(
        "days that differ",
        verification.find_mismatched_days(*stored_dfs).orderBy("order_date"),
    )
    return 3


def _inspect(warehouse: Warehouse, _: Namespace) -> None:
    """List the tables in every zone, with their sizes and sample rows."""
    print_table("tables", build_inventory(warehouse))


def _show(warehouse: Warehouse, args: Namespace) -> None:
    """Preview the rows of a table."""
    table = warehouse.zone(args.zone)[args.table]
    print_table(f"{args.zone}.{args.table}", preview(table, args.rows), args.rows)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL statement against the tables in one zone."""
    _output_result(
        warehouse.zone(args.zone).sql(args.statement, dict(args.param)), args
    )


def _watermark(warehouse: Warehouse, args: Namespace) -> None:
    """Set a step's watermark, or derive it from the stored rows if no time is given."""
    audit = AuditTrail(warehouse)
    step = _STEPS[args.step]
    if args.time:
        audit.prepare()
        audit.set_watermark(step, args.time)
    elif step == EXTRACT:
        repairs.repair_watermarks(warehouse)
    else:
        raise UsageError(
            f"only {EXTRACT.name} can take its watermarks from the stored rows"
        )
    print_table("watermarks", audit.resume_points())
    print_table("sources", SourceWatermarkStore(warehouse).read())


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Reload the facts that arrived in a time range, replacing the stored rows."""
    feeds = build_source_feeds(warehouse.spark, args.source)
    _print_steps(repairs.reload_period(warehouse, feeds, args.after, args.until))


def _withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back one load, preserving later loads."""
    _print_steps(repairs.roll_back_extraction(warehouse, args.batch_id))


def _compare(warehouse: Warehouse, args: Namespace) -> int:
    """Compare the stored facts with their sources row by row. Exit with code 3 on a mismatch."""
    feeds = build_source_feeds(warehouse.spark, args.source)
    diff_df = materialize(verification.diff_against_source(warehouse, feeds))
    _output_result(diff_df, args)
    return 0 if diff_df.isEmpty() else 3


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the gold tables as catalog views and print their DDL."""
    for statement in views.create_gold_views(warehouse, args.database):
        print(f"{statement};")


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into fewer files and list the superseded paths."""
    table = warehouse.zone(args.zone)[args.table]
    table.compact()
    print(*table.superseded_paths(), sep="\n")


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report against the warehouse tables."""
    _output_result(STORED_REPORTS[args.report](warehouse), args)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, check or backfill over a folder of source tables."""
    job = JOBS[args.job]
    options = {"root": warehouse.root.uri, "cut": args.cutoff, "cutoff": args.cutoff}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if options.get(name)
    }
    if "root" in kwargs and any(warehouse.zone(zone).table_names() for zone in ZONES):
        raise UsageError(
            f"{args.job} stores tables of its own, so it needs an empty warehouse"
        )
    _output_result(job(warehouse.spark, args.source, **kwargs), args)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


# Maps each stream name to its start function and the source tables it reads.
_STREAMS = {
    "new_orders": (loads.start_new_orders, [ORDERS.table]),
    "customer_edits": (
        partial(loads.start_edit_merge, source=CUSTOMERS),
        [CUSTOMERS.edits],
    ),
    "product_edits": (
        partial(loads.start_edit_merge, source=PRODUCTS),
        [PRODUCTS.edits],
    ),
    "daily_sales": (summaries.start_daily_sales, [ORDERS.table]),
    "category_revenue": (summaries.start_category_revenue, [ORDER_LINES.table]),
    "order_payments": (payments.start_payment_matching, [ORDERS.table, PAYMENTS.table]),
    "step_alerts": (alerts.start_step_alerts, ["log_calls"]),
    "vip_alerts": (alerts.start_vip_alerts, [ORDERS.table]),
}


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Follow source tables as a stream, taking each of their Parquet files once."""
    spark, (start_query, tables) = warehouse.spark, _STREAMS[args.name]
    streams = (
        read_stream(spark, table_path(args.source, table), table, args.files_per_batch)
        for table in tables
    )
    start_query(warehouse, *streams, every=args.every).awaitTermination()


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stream from a landing folder, validating each new file and appending it to the raw zone."""
    options = args.every, args.rename, Checks.VALUES
    loads.start_file_ingestion(warehouse, args.source, *options).awaitTermination()


def _parameter(text: str) -> tuple[str, Decimal | str]:
    """Parse ``name=value``. Only plain decimals become numbers; 007 and 1e3 remain strings."""
    name, _, value = text.partition("=")
    return name, (
        Decimal(value)
        if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", value)
        else value
    )


def _rename(text: str) -> Rename:
    """Parse ``old=new``, optionally scoped by a ``<file name>:`` or ``<file id>:`` prefix."""
    scope, _, mapping = text.rpartition(":")
    old, new = mapping.split("=")
    if scope.removeprefix("-").isdecimal():
        return Rename(old, new, file_id=int(scope))
    return Rename(old, new, file_name=scope or None)


_ARGUMENTS = {
    "zone": {"choices": ZONES},
    "table": {"help": "a table of that zone"},
    "statement": {"help": "Spark SQL, with :name for each parameter"},
    "step": {"choices": _STEPS},
    "time": {
        "type": datetime.fromisoformat,
        "nargs": "?",
        "help": "an ISO date or time",
    },
    "batch_id": {"help": "of the run that extracted the rows"},
    "database": {"help": "the catalog database that holds the views"},
    "job": {"choices": JOBS, "metavar": "job", "help": "one of: %(choices)s"},
    "report": {
        "choices": STORED_REPORTS,
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "name": {"choices": _STREAMS},
    "--source": {"required": True, "help": "the folder to read"},
    "--coerce": {
        "action": "store_true",
        "help": "make unreadable numbers null instead of failing",
    },
    "--require-all": {
        "action": "store_true",
        "help": "fail instead of skipping a missing file",
    },
    "--standard-names": {"action": "store_true", "help": "tidy the customers' names"},
    "--time-format": {"help": "the Spark pattern of order dates that are not ISO"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the last arrival to take (default: all)",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the period's start",
    },
    "--rename": {
        "type": _rename,
        "action": "append",
        "default": [],
        "metavar": "[FILE:]OLD=NEW",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "for jobs that split history at a time",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of so many files",
    },
    "--param": {
        "type": _parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--rows": {
        "type": int,
        "default": 10,
        "help": "how many rows to show (default: 10)",
    },
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}

_COMMANDS = {
    "load": (
        _load,
        "--source",
        "--coerce",
        "--require-all",
        "--standard-names",
        "--time-format",
    ),
    "update": (_update, "--source", "--until"),
    "deliveries": (_deliveries, "--source", "--rename"),
    "stream": (_stream, "name", "--source", "--every", "--files-per-batch"),
    "watch": (_watch, "--source", "--every", "--rename"),
    "run": (_run, "job", "--source", "--cutoff", "--rows", "--output"),
    "report": (_report, "report", "--rows", "--output"),
    "verify": (_verify,),
    "inspect": (_inspect,),
    "show": (_show, "zone", "table", "--rows"),
    "sql": (_sql, "zone", "statement", "--param", "--rows", "--output"),
    "watermark": (_watermark, "step", "time"),
    "compare": (_compare, "--source", "--rows", "--output"),
    "reload": (_reload, "--source", "--after", "--until"),
    "withdraw": (_withdraw, "batch_id"),
    "publish": (_publish, "database"),
    "compact": (_compact, "zone", "table"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=action is not _run, help="its root folder"
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            args.action(Warehouse.open(spark or build_session(), args.warehouse), args)
            or 0
        )
    except _USER_ERRORS as error:
        print("error:", str(error).strip().splitlines()[0], file=sys.stderr)
        return 1
