"""Key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.text import normalise_id
from tillhouse.layout import Source
from tillhouse.operators.dedup import distinct_ids


def find_duplicate_keys(df: DataFrame, source: Source) -> DataFrame:
    """Find keys with multiple rows. A ``version_count`` of 1 means they are exact duplicates."""
    versions = (
        df.filter(F.col(source.key).isNotNull())
        .groupBy(F.col(source.key).alias("key_value"), *source.attributes)
        .agg(
            F.count("*").alias("rows"),
            F.min("row_no").alias("from"),
            F.max("row_no").alias("to"),
        )
    )
    return (
        versions.groupBy(F.lit(source.name).alias("table_name"), "key_value")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("from").alias("first_row_no"),
            F.max("to").alias("last_row_no"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    fact_df: DataFrame, parent_df: DataFrame, key: str, amount_column: str
) -> DataFrame:
    """Find keys in ``fact_df``, including null, that have no match in ``parent_df``.

    ``suggested_id`` is a parent key that differs only in case or leading and trailing spaces.
    """
    parent_keys = distinct_ids(parent_df, key)
    by_normalised_key = parent_keys.groupBy(normalise_id(key).alias("canonical"))
    suggestions = by_normalised_key.agg(F.min(key).alias("suggested_id"))
    return (
        fact_df.groupBy(key)
        .agg(F.count("*").alias("row_count"), total(amount_column).alias("amount"))
        .join(parent_keys, key, "left_anti")
        .withColumn("canonical", normalise_id(key))
        .join(suggestions, "canonical", "left")
        .select(F.col(key).alias("key_value"), "row_count", "amount", "suggested_id")
    )
