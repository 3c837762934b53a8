"""Checks over the delivered files recorded in a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries.drift import propose_column_mappings
from tillhouse.deliveries.headers import build_header_report
from tillhouse.deliveries.lines import find_malformed_lines, find_duplicate_files
from tillhouse.deliveries.values import (
    coerce_numeric_values,
    file_schemas,
    parse_delivered_order_dates,
)
from tillhouse.sources.landing import DeliveredFiles
from tillhouse.sources.warehouse import Warehouse


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate headers, applying known renames and rejecting files missing required columns."""
    return build_header_report(DeliveredFiles.from_tables(spark, folder))


def match_drifted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Propose mappings from unknown headers to expected columns based on their values."""
    return propose_column_mappings(DeliveredFiles.from_tables(spark, folder))


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types to reveal columns that have drifted to mixed-type strings."""
    return file_schemas(DeliveredFiles.from_tables(spark, folder))


def quarantine_broken_lines(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine malformed lines for repair, with their location and failure reason."""
    table = Warehouse.open(spark, root).quarantine["broken_lines"]
    table.replace(find_malformed_lines(DeliveredFiles.from_tables(spark, folder)))
    return table.read()


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse amounts and quantities as numbers, coercing invalid values to null."""
    return coerce_numeric_values(DeliveredFiles.from_tables(spark, folder))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order timestamps and dates, flagging files that would fail the strict fact load."""
    return parse_delivered_order_dates(DeliveredFiles.from_tables(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate the content of an earlier delivery, regardless of file name."""
    return find_duplicate_files(DeliveredFiles.from_tables(spark, folder))
