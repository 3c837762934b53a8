"""Exact column profiling and name standardisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_column
from tillhouse.functions.money import count_or_zero
from tillhouse.functions.text import standardise_name
from tillhouse.layout import TEXT
from tillhouse.operators.frames import create_df_from_values, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count and most frequent value in a single scan.

    ``top_value``, ``max_length`` and ``padded_count`` are null for non-string columns.
    """
    text_values = F.array(*(as_column(name).cast(TEXT) for name in df.columns))
    by_value = df.select(F.posexplode(text_values).alias("place", "value")).groupBy(
        "place", "value"
    )
    # Add a placeholder row per column so that an empty table's columns are still reported.
    positions_df = create_df_from_values(
        df.sparkSession, "place", range(len(df.columns))
    )

    position = F.col("place")
    value = F.col("value")
    count = F.col("count")
    is_text = F.lit([dtype == TEXT for _, dtype in df.dtypes])[position]
    is_padded = is_text & (value != F.btrim(value, F.lit(" \t")))
    top_value = F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))
    return (
        union_by_name([by_value.count(), positions_df])
        .groupBy("place")
        .agg(
            F.lit(df.columns)[position].alias("column_name"),
            count_or_zero(F.sum(count)).alias("row_count"),
            count_or_zero(F.sum(F.when(value.isNull(), count))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            count_or_zero(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
            F.when(is_text, top_value).alias("top_value"),
            F.when(is_text, F.max(F.length(value))).alias("max_length"),
            F.when(is_text, count_or_zero(F.sum(F.when(is_padded, count)))).alias(
                "padded_count"
            ),
        )
        .drop("place")
    )


def with_standard_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise the given name columns and add a ``changed`` flag marking the modified rows."""
    standardised_columns = {name: standardise_name(name) for name in columns}
    is_changed = F.array(*standardised_columns.values()) != F.array(*columns)
    return df.withColumns(standardised_columns | {"changed": is_changed})
