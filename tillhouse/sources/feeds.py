"""Schemas and readers for source tables, each stored as ``<name>.parquet`` in a shared folder."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import time_literal
from tillhouse.layout import (
    COUNT,
    CUSTOMERS,
    DIMENSIONS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    TEXT,
    TIMESTAMP,
    Source,
)
from tillhouse.operators.frames import as_schema

# Load inputs keyed by raw table name. Each is opened lazily within its step so failures are logged.
Feeds = Mapping[str, Callable[[], DataFrame]]

_POSITION_COLUMNS = {"row_no": COUNT}
_ARRIVAL_COLUMNS = {"arrived_at": TIMESTAMP}
_EDIT_COLUMNS = {"modified_at": TIMESTAMP} | _ARRIVAL_COLUMNS
_STEP_COLUMNS = {"batch_id": TEXT, "process_name": TEXT, "layer": TEXT, "status": TEXT}
_OUTCOME_COLUMNS = {"rows_processed": COUNT, "error_message": TEXT}
_DELIVERED_FILE_COLUMNS = {
    "file_id": COUNT,
    "file_name": TEXT,
    **_ARRIVAL_COLUMNS,
    "header_line": TEXT,
}
_DELIVERED_LINE_COLUMNS = _POSITION_COLUMNS | {"file_id": COUNT, "line_text": TEXT}

_COLUMNS_BY_TABLE = {
    "src_customers": _POSITION_COLUMNS | CUSTOMERS.columns,
    "src_products": _POSITION_COLUMNS | PRODUCTS.columns,
    "src_orders": _POSITION_COLUMNS | ORDERS.columns | _ARRIVAL_COLUMNS,
    "src_order_lines": ORDER_LINES.columns | _ARRIVAL_COLUMNS,
    "src_payments": PAYMENTS.columns | _ARRIVAL_COLUMNS,
    "customer_updates": _POSITION_COLUMNS | CUSTOMERS.columns | _EDIT_COLUMNS,
    "product_updates": _POSITION_COLUMNS | PRODUCTS.columns | _EDIT_COLUMNS,
    "landing_files": _DELIVERED_FILE_COLUMNS,
    "landing_lines": _DELIVERED_LINE_COLUMNS,
    "drifted_files": _DELIVERED_FILE_COLUMNS,
    "drifted_lines": _DELIVERED_LINE_COLUMNS,
    "execution_log": {
        "execution_id": TEXT,
        **_STEP_COLUMNS,
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
        **_OUTCOME_COLUMNS,
    },
    "log_calls": {
        "call_no": COUNT,
        "execution_id": TEXT,
        "call_type": TEXT,
        "called_at": TIMESTAMP,
        **_STEP_COLUMNS,
        **_OUTCOME_COLUMNS,
    },
    "watermark_writes": {
        "write_no": COUNT,
        "process_name": TEXT,
        "last_processed_timestamp": TIMESTAMP,
        "last_batch_id": TEXT,
    },
}
TABLE_NAMES = tuple(_COLUMNS_BY_TABLE)


@cache
def schema_of(name: str) -> StructType:
    """Return a source table's declared schema, used by both batch and streaming readers."""
    return as_schema(_COLUMNS_BY_TABLE[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_source(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    return read_table(spark, folder, source.table)


@dataclass(frozen=True)
class TableFeed:
    """A callable feed that reads one source table and exposes its path."""

    spark: SparkSession
    folder: str
    name: str

    @property
    def path(self) -> str:
        return table_path(self.folder, self.name)

    def __call__(self) -> DataFrame:
        return read_table(self.spark, self.folder, self.name)


def build_source_feeds(spark: SparkSession, folder: str, *raw_tables: str) -> Feeds:
    """The source tables that feed the named raw tables, or all seven if none is named."""
    tables = {source.name: source.table for source in SOURCES}
    tables |= {source.edits: source.edits for source in DIMENSIONS}
    return {
        name: TableFeed(spark, folder, tables[name]) for name in raw_tables or tables
    }


def arrived_within(after: datetime, until: datetime | None) -> Column:
    """Return the predicate ``after < arrived_at <= until``, with no upper bound if ``until`` is None."""
    is_after = F.col("arrived_at") > time_literal(after)
    return (
        is_after
        if until is None
        else is_after & (F.col("arrived_at") <= time_literal(until))
    )


def filter_arrived_by(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows that arrived at or before ``cutoff``."""
    return df.filter(F.col("arrived_at") <= time_literal(cutoff))


def filter_arrived_after(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows that arrived strictly after ``cutoff``."""
    return df.filter(F.col("arrived_at") > time_literal(cutoff))
