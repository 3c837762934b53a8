"""Schema drift detection: identify renamed columns from their values.

Each column with an unknown header is compared with every expected column missing from its file,
using that column's values in earlier deliveries of the same source. Values are compared in three
representations, so that previously unseen order ids can still be distinguished from previously
unseen customer ids:

============== ==================== =====================
representation ``ORD000123``        ``ana7@shop.example``
============== ==================== =====================
value          ``ORD000123``        ``ana7@shop.example``
pattern        ``ORD999999``        ``shop.example``
shape          ``A9``               ``a9@a.a``
============== ==================== =====================
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.deliveries.headers import expected_columns
from tillhouse.deliveries.values import explode_columns
from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.csv_fields import parse_header
from tillhouse.functions.money import count_or_zero, safe_divide
from tillhouse.layout import SOURCE_FILES
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.landing import DeliveredFiles, field_at
from tillhouse.sources.scratch import materialize

_REPRESENTATIONS = ("value", "pattern", "shape")
_COLUMN_KEY = ["file_id", "place"]


def _hash_representations(text: Column) -> Column:
    pattern = F.translate(F.substring_index(text, "@", -1), "012345678", "9" * 9)
    shape = text
    for regex, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}]+", "a"),
        ("[0-9]+", "9"),
    ):
        shape = F.regexp_replace(shape, regex, symbol)
    return F.array(*map(F.xxhash64, (text, pattern, shape)))


def _get_delivered_columns(deliveries: DeliveredFiles) -> DataFrame:
    """List each file's columns. Known renames are not applied, so the values can confirm them."""
    names = F.transform(
        parse_header(F.col("header_line")), lambda name: F.lower(F.trim(name))
    )
    return explode_columns(deliveries.files, names).select(
        *_COLUMN_KEY,
        "file_name",
        "column_name",
        F.struct("arrived_at", "file_id").alias("arrival"),
        F.array_contains(expected_columns(), F.col("column_name")).alias("is_usual"),
        F.array_except(expected_columns(), names).alias("absent"),
    )


def _find_closest_columns(tokens_df: DataFrame) -> DataFrame:
    """Match each unknown column to the missing one with the most overlap across representations."""
    join_keys = ["file_name", "view", "token"]
    known_tokens_df = (
        tokens_df.filter("is_usual")
        .groupBy(*join_keys, F.col("column_name").alias("closest_column"))
        .agg(F.min("arrival").alias("first_seen"))
    )
    is_candidate = F.array_contains("absent", F.col("closest_column"))
    match_counts = (
        count_or_zero(F.sum(F.when(F.col("view") == index, F.col("count")))).alias(name)
        for index, name in enumerate(_REPRESENTATIONS)
    )
    overlaps_df = (
        lookup_join(tokens_df.filter(~F.col("is_usual")), known_tokens_df, join_keys)
        .filter(is_candidate & (F.col("first_seen") < F.col("arrival")))
        .groupBy(*_COLUMN_KEY, "closest_column")
        .agg(F.sum("count").alias("matches"), *match_counts)
    )
    best_match = F.max(F.struct("matches", "closest_column", *_REPRESENTATIONS)).alias(
        "closest"
    )
    return (
        overlaps_df.groupBy(*_COLUMN_KEY)
        .agg(best_match)
        .select(*_COLUMN_KEY, "closest.*")
    )


def propose_column_mappings(
    deliveries: DeliveredFiles, min_score: float = 0.5
) -> DataFrame:
    """Return one row per unknown header in each file, with the expected column it likely maps to.

    Each overlap is the fraction of the column's values previously seen in the closest column, and
    ``score`` is the mean overlap. The verdict is ``renamed`` if the score is at least ``min_score``
    and no other header in the file matches that column better. Otherwise it is ``new_column``, or
    ``no_values`` if the column is empty.
    """
    deliveries = deliveries.named(*SOURCE_FILES)
    columns_df = _get_delivered_columns(deliveries)
    token_counts_df = (
        deliveries.records()
        .select(
            "file_id", "fields", F.posexplode("columns").alias("place", "column_name")
        )
        .select(*_COLUMN_KEY, F.trim(field_at(F.col("place"))).alias("text"))
        .groupBy(*_COLUMN_KEY, "text")
        .count()
        .dropna()
        .select(
            *_COLUMN_KEY,
            "count",
            F.posexplode(_hash_representations(F.col("text"))).alias("view", "token"),
        )
        .groupBy(*_COLUMN_KEY, "view", "token")
        .agg(F.sum("count").alias("count"))
    )
    tokens_df = materialize(lookup_join(token_counts_df, columns_df, _COLUMN_KEY))
    value_counts_df = (
        tokens_df.filter(F.col("view") == 0)
        .groupBy(*_COLUMN_KEY)
        .agg(F.sum("count").alias("values"))
    )

    rank_window = Window.partitionBy("file_id", "closest_column").orderBy(
        F.desc("score"), "place"
    )
    is_renamed = (F.col("score") >= min_score) & (F.row_number().over(rank_window) == 1)
    verdict = first_matching_label(
        {"no_values": F.isnull("values"), "renamed": is_renamed}, "new_column"
    )
    return (
        columns_df.filter(~F.col("is_usual"))
        .join(value_counts_df, _COLUMN_KEY, "left")
        .join(_find_closest_columns(tokens_df), _COLUMN_KEY, "left")
        .withColumn(
            "score",
            safe_divide(
                count_or_zero("matches"), F.col("values") * len(_REPRESENTATIONS)
            ),
        )
        .withColumn("verdict", verdict)
        .select(
            "file_id",
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            F.col("column_name").alias("header_name"),
            "verdict",
            F.when(F.col("verdict") == "renamed", F.col("closest_column")).alias(
                "proposed_column"
            ),
            "score",
            count_or_zero("values").alias("value_count"),
            *(
                safe_divide(count_or_zero(name), "values").alias(f"{name}_overlap")
                for name in _REPRESENTATIONS
            ),
        )
    )
