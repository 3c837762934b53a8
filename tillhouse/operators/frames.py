"""DataFrame utilities for schemas, unions, column selection and casting."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.columns import as_column, quoted
from tillhouse.functions.parsing import fail_if_unparsed, parse_as_type
from tillhouse.layout import TEXT


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required to load it."""


def as_schema(types: Mapping[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type changes."""
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        existing_type = types.setdefault(field.name, field.dataType).simpleString()
        if existing_type != (incoming_type := field.dataType.simpleString()):
            raise TypeError(
                f"column {field.name} is stored as {existing_type}, not {incoming_type}"
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def create_df_from_values(
    spark: SparkSession, name: str, values: Iterable
) -> DataFrame:
    """Create a single-column DataFrame from a small collection of literals."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a column that holds each one's label."""
    return union_by_name(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    With plain ``withColumn``, Spark inlines the expression into every reference in a later filter.
    It cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    existing = set(df.columns)
    return df.select(*(quoted(name) for name in columns if name in existing))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing every missing required column."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"required column absent: {', '.join(missing)}")
    return df


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    strict: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Cast columns to the given types, skipping any that are missing from ``df``.

    Unparseable strings become null, or fail the job if ``strict`` is set.
    """
    casts = {}
    for name, current_type in df.dtypes:
        target_type = types.get(name, current_type)
        if target_type == current_type:
            continue
        column = as_column(name)
        if current_type == TEXT:
            parsed = parse_as_type(column, target_type, time_format)
            casts[name] = fail_if_unparsed(parsed, column, name) if strict else parsed
        else:
            casts[name] = column.cast(target_type)
    return df.withColumns(casts) if casts else df
