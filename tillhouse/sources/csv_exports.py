"""Read and write full-table CSV exports: a single file or part files with a shared header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_column
from tillhouse.functions.csv_fields import (
    column_name,
    parse_header,
    missing_to_null,
    split_fields,
    unquoted,
)
from tillhouse.functions.parsing import TYPE_PATTERNS, infer_type
from tillhouse.operators.frames import with_column_computed_once, cast_columns
from tillhouse.sources.csv_records import (
    POSITION_COLUMNS,
    MalformedCsvError,
    raise_csv_error,
    read_records,
)

FILE_POSITION = "file_position"

# Compressed part files are not splittable: a single task reads each one, regardless of size.
_ROWS_PER_COMPRESSED_PART = 250_000


def _parse_header(spark: SparkSession, header: str) -> list[str]:
    """Parse a header line into normalized column names."""
    names = F.transform(parse_header(F.lit(header)), column_name)
    return spark.sql("VALUES (0)").select(names).first()[0]


def _with_fields(records_df: DataFrame, max_fields: int) -> DataFrame:
    text = F.col("text")
    field_count = F.array_size("fields")
    is_valid = (
        F.when(field_count.isNull(), raise_csv_error("bad quoting", text))
        .when(
            field_count > max_fields,
            raise_csv_error("a line has too many fields", text),
        )
        .otherwise(True)
    )
    return with_column_computed_once(records_df, "fields", split_fields(text)).filter(
        is_valid
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    coerce: bool = False,
) -> DataFrame:
    """Read a CSV export by header name, adding ``file_position`` as a sort key.

    Results do not depend on file or split size. Missing-value markers become null and short lines
    are padded; invalid quoting, an unclosed quote or too many fields raises an error. Columns in
    ``types`` are cast and the rest remain strings. A failed cast raises an error, or yields null
    if ``coerce`` is set. If ``types`` is omitted, types are inferred from all values.
    """
    header, records_df = read_records(spark, path)
    if not (columns := _parse_header(spark, header)):
        raise MalformedCsvError(f"no readable header in {path}")
    column_indexes = {name: columns.index(name) for name in columns}
    df = _with_fields(records_df, len(columns)).select(
        *(
            unquoted(F.get("fields", index)).alias(name)
            for name, index in column_indexes.items()
        ),
        F.struct(*POSITION_COLUMNS).alias(FILE_POSITION),
    )
    df = df.withColumns(
        {name: missing_to_null(as_column(name)) for name in column_indexes}
    )
    if types is None:
        inferred_types = df.agg(
            *(infer_type(as_column(name)) for name in column_indexes)
        ).first()
        types = {
            name: dtype
            for name, dtype in zip(column_indexes, inferred_types)
            if dtype in TYPE_PATTERNS
        }
    return cast_columns(df, types, strict=not coerce)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new folder of CSV part files that round-trip through :func:`read_csv`.

    ``compression`` is a Spark text compression codec, such as ``gzip``.
    """
    writer = df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    if compression:
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_COMPRESSED_PART)
    writer.csv(
        path,
        compression=compression,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
