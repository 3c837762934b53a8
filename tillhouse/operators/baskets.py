"""Exact frequent itemset and co-occurrence counts for market basket analysis.

Items below the minimum support are pruned first, and candidate itemsets are generated only from two
frequent itemsets in the same basket. The largest baskets, such as a placeholder order containing
half the catalogue, are never expanded into pairs. Instead, each item has a bitmask (``giants``) with
one bit per such basket, and an itemset's support in them is the bit count of its items' ANDed masks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import profile_from_counts, lookup_join
from tillhouse.operators.pairs import (
    SALT_BUCKET_SIZE,
    SALT_BUCKETS,
    salt_bucket_count,
    salted_join,
)
from tillhouse.session import tasks_sized_for
from tillhouse.sources.scratch import materialize

# Limited by the bits in a bigint. Any further large baskets are expanded as usual, with salting.
_MAX_LARGE_BASKETS = 63

# An itemset is stored as its greatest item plus a sorted prefix of the remaining items.
_ITEMSET_KEYS = ["prefix", "item"]


@dataclass(frozen=True)
class _Baskets:
    """Frequent ``items`` and their ``occurrences`` outside the bitmask-encoded baskets.

    ``pairing_rows`` is an upper bound on the combined number of occurrences and their pairs.
    """

    basket_count: int
    giant_count: int
    pairing_rows: int
    items: DataFrame
    occurrences: DataFrame


def _prepare_baskets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    support: int,
    max_large_baskets: int,
    giant_size: int,
) -> _Baskets:
    renamed = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    # Keep IDs only for large baskets; the rest are just counted by size.
    large_basket_id = F.when(F.col("size") > giant_size, F.col("basket")).alias(
        "basket"
    )
    with tasks_sized_for(df.sparkSession, df.count()):
        basket_items = materialize(renamed.dropna().distinct())
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        size_histogram = materialize(sizes.groupBy(large_basket_id, "size").count())
    large_baskets = size_histogram.dropna(subset="basket")
    encoded_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("size"), "basket").take(
            max_large_baskets
        )
    ]

    bit_exprs = (
        F.when(F.col("basket") == basket_id, 1 << index)
        for index, basket_id in enumerate(encoded_ids)
    )
    basket_bit = F.coalesce(*bit_exprs, F.lit(0).cast("bigint"))
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"), F.bit_or(basket_bit).alias("giants"))
        .filter(F.col("support") >= support)
    )
    unencoded_items = lookup_join(
        basket_items.filter(basket_bit == 0), items.drop("support"), "item"
    )
    bucket_counts = large_baskets.select(
        "basket", salt_bucket_count(F.col("size"), giant_size)
    )
    empty_prefix = F.array().cast(f"array<{dict(basket_items.dtypes)['item']}>")
    occurrences = (
        lookup_join(
            unencoded_items, bucket_counts, "basket", "left", profile=basket_items
        )
        .fillna({SALT_BUCKETS: 1})
        .withColumn("prefix", empty_prefix)
    )
    expanded_row_count = F.when(
        basket_bit == 0, F.col("count") * F.col("size") * (F.col("size") + 1) / 2
    )
    basket_count, pairing_rows = size_histogram.agg(
        F.sum("count"), F.sum(expanded_row_count)
    ).first()
    return _Baskets(
        basket_count or 0, len(encoded_ids), int(pairing_rows or 0), items, occurrences
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate (k + 1)-itemset occurrences by self-joining k-itemsets on basket and prefix."""
    right = occurrences.withColumnsRenamed({"item": "other", "giants": "other_giants"})
    return (
        salted_join(occurrences, right, ["basket", "prefix"], spread_by="item")
        .filter(F.col("item") < F.col("other"))
        .select(
            "basket",
            SALT_BUCKETS,
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.col("other").alias("item"),
            F.col("giants").bitwiseAND(F.col("other_giants")).alias("giants"),
        )
    )


def _filter_by_support(occurrences: DataFrame, support: int) -> DataFrame:
    return (
        occurrences.groupBy(_ITEMSET_KEYS)
        .agg((F.count("*") + F.bit_count(F.max("giants"))).alias("support"))
        .filter(F.col("support") >= support)
    )


def _find_itemset_occurrences(
    itemsets: DataFrame, subset_occurrences: DataFrame
) -> DataFrame:
    """Find the occurrences of ``itemsets``, joining only the subsets they were generated from."""
    parent_prefix = F.slice("prefix", 1, F.size("prefix") - 1).alias("prefix")
    parent_item = F.explode(F.array(F.element_at("prefix", -1), "item")).alias("item")
    parent_itemsets = materialize(
        itemsets.select(parent_prefix, parent_item).distinct()
    )
    candidates = _extend_itemsets(
        lookup_join(subset_occurrences, parent_itemsets, _ITEMSET_KEYS, "left_semi")
    )
    return lookup_join(
        candidates,
        itemsets,
        _ITEMSET_KEYS,
        "left_semi",
        profile_from_counts(itemsets, _ITEMSET_KEYS, "support"),
    )


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    support: int,
    giant_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``support`` baskets.

    Returns ``items`` and ``support``. Fewer than ``support`` baskets are bitmask-encoded, so every
    frequent itemset occurs in at least one expanded basket.
    """
    max_large_baskets = min(support - 1, _MAX_LARGE_BASKETS)
    baskets = _prepare_baskets(
        df, basket_col, item_col, support, max_large_baskets, giant_size
    )
    occurrences = baskets.occurrences
    estimated_rows = baskets.pairing_rows
    levels = []
    while True:
        with tasks_sized_for(df.sparkSession, estimated_rows):
            itemsets = materialize(
                _filter_by_support(_extend_itemsets(occurrences), support)
            )
            levels.append(itemsets)
            shared_prefixes = (
                itemsets.groupBy("prefix").count().filter(F.col("count") > 1)
            )
            if shared_prefixes.isEmpty():
                break
            occurrences = materialize(_find_itemset_occurrences(itemsets, occurrences))
        estimated_rows = occurrences.count()
    return union_by_name(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"), "support"
    )


def _top_pairs_in_large_baskets(baskets: _Baskets, support: int, k: int) -> DataFrame:
    """Find each item's top co-occurring items, counting only the bitmask-encoded baskets.

    Items with the same bitmask are equivalent here, so the join is between distinct bitmasks rather
    than items. Only the lowest ``k + 1`` items per bitmask can appear in any item's top ``k``.
    """
    items = baskets.items.filter(F.bit_count("giants") >= support).select(
        "item", "giants"
    )
    bit_indices = F.sequence(F.lit(0), F.lit(baskets.giant_count - 1))
    masks = (
        items.select("giants")
        .distinct()
        .withColumn("place", F.explode(bit_indices))
        .filter(F.getbit("giants", "place") == 1)
    )
    bucket_counts = masks.groupBy("place").agg(salt_bucket_count(F.count("*")))
    # Safe to broadcast: one row per bitmask-encoded basket.
    masks = masks.join(F.broadcast(bucket_counts), "place")
    other_masks = masks.withColumnRenamed("giants", "other_giants")
    shared_mask = F.col("giants").bitwiseAND(F.col("other_giants"))
    is_lowest_shared_bit = F.getbit(shared_mask.bitwiseAND(-shared_mask), "place") == 1
    mask_pairs = (
        salted_join(masks, other_masks, ["place"], spread_by="giants")
        .filter(is_lowest_shared_bit & (F.bit_count(shared_mask) >= support))
        .select(
            "giants",
            "other_giants",
            F.bit_count(shared_mask).cast("bigint").alias("together"),
        )
    )
    lowest_items = top_per_key(items, ["giants"], ["item"], k + 1, "place").select(
        F.col("giants").alias("other_giants"), F.col("item").alias("other")
    )
    candidates = lookup_join(
        mask_pairs, lowest_items, "other_giants", profile=other_masks
    )
    top_candidates = top_per_key(
        candidates, ["giants"], [F.desc("together"), "other"], k + 1, "place"
    )
    pairs = lookup_join(items, top_candidates, "giants").filter(
        F.col("item") != F.col("other")
    )
    return pairs.select("item", "other", "together")


def find_top_cooccurring_items(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    support: int,
    k: int,
    giant_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Find each item's top ``k`` co-occurring items that share at least ``support`` baskets.

    Returns ``item``, ``rank``, ``other``, ``together``, ``confidence`` and ``lift``. Ties are broken
    by ``other`` in ascending order.
    """
    baskets = _prepare_baskets(
        df, basket_col, item_col, support, _MAX_LARGE_BASKETS, giant_size
    )
    first, second = F.col("prefix")[0], F.col("item")
    symmetric_pairs = F.array(
        F.struct(first.alias("item"), second.alias("other")),
        F.struct(second.alias("item"), first.alias("other")),
    )
    pairs = _filter_by_support(_extend_itemsets(baskets.occurrences), support).select(
        F.inline(symmetric_pairs), F.col("support").alias("together")
    )
    if baskets.giant_count >= support:
        pairs = pairs.unionByName(_top_pairs_in_large_baskets(baskets, support, k))
        pairs = pairs.groupBy("item", "other").agg(F.max("together").alias("together"))
    with tasks_sized_for(df.sparkSession, baskets.pairing_rows):
        top_pairs = materialize(
            top_per_key(pairs, ["item"], [F.desc("together"), "other"], k, "rank")
        )

    item_support = baskets.items.select("item", "support")
    confidence = F.col("together") / F.col("support")
    return (
        lookup_join(top_pairs, item_support.toDF("other", "other_support"), "other")
        .join(item_support, "item")
        .select(
            "item",
            "rank",
            "other",
            "together",
            confidence.alias("confidence"),
            (confidence * baskets.basket_count / F.col("other_support")).alias("lift"),
        )
    )
