"""Extract values from delivered records, infer their types and parse numbers and dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import count_or_zero
from tillhouse.functions.parsing import (
    infer_type,
    read_money,
    read_time,
    classify_parse_result,
)
from tillhouse.functions.times import truncate_to_day
from tillhouse.layout import COUNT, MONEY, ORDERS, SOURCES, Source
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.landing import DeliveredFiles, field, field_at
from tillhouse.sources.scratch import materialize

NUMBER_COLUMNS = tuple(
    name
    for source in SOURCES
    for name, dtype in source.columns.items()
    if dtype in (MONEY, COUNT)
)


def scan_records(
    deliveries: DeliveredFiles, source: Source, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a source's records as strings, resolved by header name. Missing columns are null."""
    values = (field(name).alias(name) for name in (*source.columns, *extra_columns))
    return deliveries.named(source.file_name).records().select("file_id", *values)


def explode_columns(df: DataFrame, columns: Column) -> DataFrame:
    """Explode ``columns`` into one row per ``column_name``, with its 0-based index as ``place``.

    Only the first occurrence of a duplicate name is kept.
    """
    first_index = F.array_position(columns, F.col("column_name")) - 1
    exploded_df = df.select("*", F.posexplode(columns).alias("place", "column_name"))
    return exploded_df.filter(F.col("place") == first_index)


def file_schemas(deliveries: DeliveredFiles) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    text = F.col("text")
    column_stats_df = (
        deliveries.records()
        .select(
            "file_id", "fields", F.posexplode("columns").alias("place", "column_name")
        )
        .withColumn("text", field_at(F.col("place")))
        .groupBy("file_id", "place")
        .agg(
            infer_type(text).alias("inferred_type"),
            F.count(text).alias("filled_count"),
            F.count("*").alias("record_count"),
        )
    )
    columns_df = explode_columns(deliveries.headers(), F.col("columns"))
    return columns_df.join(column_stats_df, ["file_id", "place"], "left").select(
        "file_id",
        "column_name",
        (F.col("place") + 1).alias("column_no"),
        F.coalesce("inferred_type", F.lit("empty")).alias("inferred_type"),
        count_or_zero("filled_count").alias("filled_count"),
        count_or_zero(F.col("record_count") - F.col("filled_count")).alias(
            "null_count"
        ),
    )


def coerce_numeric_values(
    deliveries: DeliveredFiles, columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Return the raw text and parsed value of each numeric field, with null for invalid values."""
    present_columns = F.array_intersect("columns", F.lit(list(columns)))
    text = F.col("raw_text")
    number = F.col("number_value")
    return (
        deliveries.records()
        .withColumn("column_name", F.explode(present_columns))
        .select("row_no", "column_name", field(F.col("column_name")).alias("raw_text"))
        .withColumn("number_value", read_money(text))
        .withColumn("outcome", classify_parse_result(text, number))
    )


def parse_delivered_order_dates(deliveries: DeliveredFiles) -> DataFrame:
    """Return each raw and parsed order date, and whether its file has no unparseable dates."""
    text = F.col("raw_text")
    timestamp = F.col("order_date")
    dates_df = (
        deliveries.named(ORDERS.file_name)
        .records()
        .select("row_no", "file_id", field("order_date").alias("raw_text"))
        .withColumn("order_date", read_time(text))
        .withColumns(
            {
                "order_day": truncate_to_day(timestamp),
                "outcome": classify_parse_result(text, timestamp),
            }
        )
    )
    file_passes = F.bool_and(F.col("outcome") != "unreadable").alias("file_passes")
    file_status_df = materialize(dates_df.groupBy("file_id").agg(file_passes))
    flagged_df = lookup_join(
        dates_df, file_status_df, "file_id", profile=deliveries.lines
    )
    return flagged_df.select(*dates_df.columns, "file_passes")
