"""Validate each delivered file's header against the expected columns of its source."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.csv_fields import column_name, parse_header
from tillhouse.functions.money import count_or_zero
from tillhouse.layout import SOURCE_FILES, SOURCES, Source
from tillhouse.sources.landing import DeliveredFiles

_FINDING_COLUMNS = (
    "renamed_count",
    "missing_required",
    "missing_optional",
    "unexpected_columns",
)


def _lookup_by_source(get_names: Callable[[Source], Iterable[str]]) -> Column:
    """Look up the column names for a file's source, or null if the file matches no source."""
    file_name = F.col("file_name")
    cases = (
        F.when(file_name == source.file_name, F.lit([*get_names(source)]))
        for source in SOURCES
    )
    return F.coalesce(*cases)


def expected_columns() -> Column:
    return _lookup_by_source(lambda source: source.columns)


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.array_sort(names), ",")


def validate_headers(deliveries: DeliveredFiles) -> DataFrame:
    """Return each file with its header validation findings and the resulting ``verdict``.

    A file is ``ignored`` if its name matches no source, ``rejected`` if a required column is still
    missing after applying known renames, and ``accepted`` otherwise.
    """
    actual = F.col("columns")
    expected = expected_columns()
    required = _lookup_by_source(lambda source: source.required)
    renamed = F.filter(
        parse_header(F.col("header_line")), lambda name: name != column_name(name)
    )
    findings = (
        F.array_size(renamed),
        _join_sorted(F.array_except(required, actual)),
        _join_sorted(F.array_except(expected, F.concat(required, actual))),
        _join_sorted(F.array_except(actual, expected)),
    )
    verdict_conditions = {
        "ignored": ~F.col("file_name").isin(*SOURCE_FILES),
        "rejected": F.col("missing_required") != "",
    }
    return (
        deliveries.headers()
        .withColumns(dict(zip(_FINDING_COLUMNS, findings)))
        .withColumn(
            "verdict", first_matching_label(verdict_conditions, otherwise="accepted")
        )
        .drop("columns")
    )


def build_header_report(deliveries: DeliveredFiles) -> DataFrame:
    """Return each file's verdict, header findings and line count."""
    line_counts_df = deliveries.lines.groupBy("file_id").count()
    return (
        validate_headers(deliveries)
        .join(line_counts_df, "file_id", "left")
        .withColumn("line_count", count_or_zero("count"))
        .select("file_id", "file_name", "verdict", *_FINDING_COLUMNS, "line_count")
    )
