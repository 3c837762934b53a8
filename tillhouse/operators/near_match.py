"""Fuzzy matching of strings within edit distance 1, without comparing all pairs in a block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import SALT_BUCKETS, salt_bucket_count, salted_join
from tillhouse.sources.scratch import materialize


def _find_single_edit_pairs(spellings_df: DataFrame) -> DataFrame:
    """Return pairs of spellings in the same block that differ by one insertion or substitution.

    Each spelling is indexed by every pattern with one wildcard, replacing a character or inserted
    between two. Distinct spellings share a pattern if and only if they are one edit apart, so every
    joined pair is a match, and a pattern has at most one spelling per character of the alphabet.
    """
    text = F.col("_spelling.text")
    position = F.col("_place")
    width = F.col("_width")
    pattern = F.xxhash64(
        "_spelling.block", F.left(text, position), F.substr(text, position + width + 1)
    )
    patterns_df = (
        spellings_df.withColumn("_width", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.length(text) - width)))
        .select("_spelling", pattern.alias("_pattern"))
    )
    other_text = F.col("_other.text")
    return (
        patterns_df.join(
            patterns_df.withColumnRenamed("_spelling", "_other").hint("merge"),
            "_pattern",
        )
        .filter(
            (text < other_text) & (F.col("_spelling.block") == F.col("_other.block"))
        )
        .filter(F.levenshtein(text, other_text, 1) == 1)
        .select("_spelling", "_other")
        .distinct()
    )


def _drop_singleton_blocks(spellings_df: DataFrame) -> DataFrame:
    """Drop blocks that contain only one spelling, which is the common case."""
    blocked_df = spellings_df.select("_spelling", "_spelling.block")
    candidate_blocks_df = blocked_df.groupBy("block").count().filter(F.col("count") > 1)
    return lookup_join(blocked_df, candidate_blocks_df, "block", "left_semi")


def find_fuzzy_matches(
    df: DataFrame, key: str, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find row pairs in the same block whose non-empty ``text_column`` is within edit distance 1.

    Returns ``lower`` and ``higher``, the two values of the unique ``key``, and their ``distance``.
    Matching runs on distinct spellings; rows are paired only after their spellings have matched.
    """
    spelling = F.struct(
        F.struct(*blocking_keys).alias("block"), F.col(text_column).alias("text")
    )
    records_df = materialize(
        df.select(F.col(key).alias("_id"), spelling.alias("_spelling"))
    )
    spellings_df = materialize(
        records_df.groupBy("_spelling").agg(F.count("*").alias("_size"))
    )
    bucket_counts_df = spellings_df.select(
        "_spelling", salt_bucket_count(F.col("_size"))
    )

    duplicates_df = spellings_df.filter(F.col("_size") > 1).select("_spelling")
    exact_df = duplicates_df.withColumn("_other", F.col("_spelling"))
    matches_df = exact_df.unionByName(
        _find_single_edit_pairs(_drop_singleton_blocks(spellings_df))
    ).join(bucket_counts_df, "_spelling")
    other_records_df = records_df.select(
        F.col("_id").alias("_other_id"), F.col("_spelling").alias("_other")
    )
    pairs_df = salted_join(
        lookup_join(records_df, bucket_counts_df, "_spelling"),
        lookup_join(other_records_df, matches_df, "_other").select(
            "_spelling", "_other", "_other_id", SALT_BUCKETS
        ),
        ["_spelling"],
        spread_by="_id",
    )
    spellings_differ = F.col("_spelling") != F.col("_other")
    return pairs_df.filter(
        spellings_differ | (F.col("_id") < F.col("_other_id"))
    ).select(
        F.least("_id", "_other_id").alias("lower"),
        F.greatest("_id", "_other_id").alias("higher"),
        spellings_differ.cast("int").alias("distance"),
    )
