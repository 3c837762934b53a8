"""Landing to raw: ingest records into their source's raw table and quarantine rejected lines."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.deliveries.headers import validate_headers
from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.parsing import read_time
from tillhouse.layout import (
    COUNT,
    EXTRACT,
    INTAKE,
    ORDERS,
    SOURCE_FILES,
    SOURCES,
    Source,
)
from tillhouse.operators.frames import (
    as_schema,
    create_empty_df,
    with_column_computed_once,
    cast_columns,
)
from tillhouse.plans.extract import append_raw, raw_types
from tillhouse.plans.lineage import METADATA_COLUMNS, BatchStamp
from tillhouse.plans.run import LoadRun, StepRun
from tillhouse.sources.landing import (
    DeliveredFiles,
    Rename,
    get_earliest_unprocessed_time,
    field,
    read_landing_lines,
    filter_valid_records,
    filter_unprocessed,
)
from tillhouse.sources.table import Table
from tillhouse.sources.upkeep import tidy
from tillhouse.sources.warehouse import Warehouse

DELIVERED_FILES = "delivered_files"
REJECTED_LINES = "refused_lines"

# Suffix for source columns whose names collide with a warehouse metadata column.
CONFLICT_SUFFIX = "_src"

WriteFn = Callable[[Table, DataFrame], int]


class Checks(Enum):
    """How strictly delivered files are validated. Each level includes the previous ones."""

    LINES = "broken lines go to quarantine, and all records are stored as text"
    HEADERS = "a file that lacks a required column is rejected"
    VALUES = "records without an id or with a bad date go to quarantine, and numbers are read"


def _parse_text_records(
    lines: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Parse a source's records as string columns, with delivery time, file id and row number."""
    values = (
        field(name).alias(name + CONFLICT_SUFFIX if name in METADATA_COLUMNS else name)
        for name in columns
    )
    records = filter_valid_records(lines.filter(F.col("file_name") == source.file_name))
    return records.select(
        *values, F.col("arrived_at").alias("delivered_at"), "file_id", "row_no"
    )


def typed_records(
    lines: DataFrame, source: Source, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse and cast a source's records, with any extra ``columns``. Invalid numbers become null."""
    records = _parse_text_records(
        lines, source, list(dict.fromkeys([*source.columns, *columns]))
    )
    return cast_columns(records, raw_types(source))


def _rejection_reason() -> Column:
    """Return the rejection reason for a well-formed record, or null if it is valid."""
    file_name = F.col("file_name")
    key_name = F.coalesce(
        *(F.when(file_name == source.file_name, source.key) for source in SOURCES)
    )
    order_date = field("order_date")
    is_invalid_date = (
        (file_name == ORDERS.file_name)
        & order_date.isNotNull()
        & read_time(order_date).isNull()
    )
    return first_matching_label(
        {
            "missing_id": field(key_name).isNull(),
            "unreadable_order_date": is_invalid_date,
        }
    )


def validate_lines(deliveries: DeliveredFiles) -> DataFrame:
    """Validate non-empty lines, also setting ``reason`` for missing ids and invalid order dates."""
    lines = deliveries.checked_lines().filter(F.col("line_text") != "")
    return with_column_computed_once(
        lines, "reason", F.coalesce("reason", _rejection_reason())
    )


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, stamp: BatchStamp, write: WriteFn
) -> int:
    """Write lines that have a rejection ``reason`` to quarantine for later repair."""
    rejected = lines.filter(F.col("reason").isNotNull()).withColumn(
        "batch_id", F.lit(stamp.batch_id)
    )
    columns = ("file_id", "file_name", "row_no", "reason", "line_text", "batch_id")
    return write(warehouse.quarantine[REJECTED_LINES], rejected.select(*columns))


def _store_records(
    warehouse: Warehouse,
    step: StepRun,
    deliveries: DeliveredFiles,
    write: WriteFn,
    level: Checks,
) -> list[str]:
    """Write each record to its source's raw table and return the file names found."""
    columns_by_file = deliveries.columns_by_name()
    validate_values = level is Checks.VALUES
    lines = (
        validate_lines(deliveries) if validate_values else deliveries.checked_lines()
    )

    def extract_source(source: Source) -> int:
        parse = typed_records if validate_values else _parse_text_records
        raw_df = step.stamp.raw(
            parse(lines, source, columns_by_file[source.file_name]), source.file_name
        )
        return write(warehouse.raw[source.name], raw_df)

    step.store(
        (
            partial(extract_source, source)
            for source in SOURCES
            if source.file_name in columns_by_file
        ),
        uncounted=[partial(quarantine_lines, warehouse, lines, step.stamp, write)],
    )
    return list(columns_by_file)


def extract_landing_folder(run: LoadRun, folder: str) -> None:
    """Overwrite each raw table with all records from its delivered files, keeping every column."""
    with run.step(EXTRACT) as step:
        deliveries = DeliveredFiles.from_folder(
            run.warehouse.spark, folder, *SOURCE_FILES
        )
        found_files = _store_records(
            run.warehouse, step, deliveries, Table.replace, Checks.LINES
        )
        for file_name in SOURCE_FILES:
            if file_name not in found_files:
                run.skip(file_name)


class FileIngestion:
    """A single batch or streaming attempt to append new files to raw.

    Both modes track processed files in the ``delivered_files`` audit table, with each file's
    validation result and missing columns. Rejected files are retried whenever ``renames`` are given.
    Output from an interrupted attempt with the same ``label`` is discarded first.
    """

    def __init__(
        self, warehouse: Warehouse, label: str, level: Checks, renames: Sequence[Rename]
    ):
        self._warehouse = warehouse
        self._checks = level
        self._renames = renames
        self._ledger = warehouse.audit[DELIVERED_FILES]
        self._append = partial(append_raw, label=label)
        raw_tables = (warehouse.raw[source.name] for source in SOURCES)
        for table in (self._ledger, warehouse.quarantine[REJECTED_LINES], *raw_tables):
            table.discard(label)
            tidy(table)

    def taken(self) -> DataFrame:
        """Return the processed files that need no retry, identified by ``file_id``."""
        if not self._ledger.exists():
            return create_empty_df(self._warehouse.spark, as_schema({"file_id": COUNT}))
        files = self._ledger.read()
        return files.filter(F.col("verdict") != "rejected") if self._renames else files

    def store(self, step: StepRun, text_df: DataFrame) -> None:
        """Ingest the files in ``text_df`` that have not been processed yet."""
        deliveries = DeliveredFiles.from_text(filter_unprocessed(text_df, self.taken()))
        deliveries = replace(deliveries, renames=self._renames)
        header_results = validate_headers(deliveries)
        if self._checks is Checks.LINES:
            header_results = header_results.replace(
                "rejected", "accepted", subset=["verdict"]
            )
        accepted = replace(
            deliveries, files=header_results.filter(F.col("verdict") == "accepted")
        )
        _store_records(self._warehouse, step, accepted, self._append, self._checks)
        self._append(
            self._ledger,
            header_results.withColumn("batch_id", F.lit(step.stamp.batch_id)),
        )


def extract_new_deliveries(
    run: LoadRun,
    folder: str,
    renames: Sequence[Rename] = (),
    level: Checks = Checks.VALUES,
) -> None:
    """Append valid records from a landing folder's unprocessed files to the raw tables."""
    spark = run.warehouse.spark
    with run.step(EXTRACT, watermark_of=INTAKE) as step:
        ingestion = FileIngestion(run.warehouse, step.label, level, renames)
        if (
            earliest_time := get_earliest_unprocessed_time(
                spark, folder, ingestion.taken()
            )
        ) is not None:
            text_df = read_landing_lines(spark.read, folder)
            ingestion.store(
                step, text_df.filter(F.col("file_modification_time") >= earliest_time)
            )
