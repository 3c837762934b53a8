"""Recommend popular products from the sub-categories that each customer buys from repeatedly.

Products are ranked by popularity, both globally and within each (category, sub-category). The
``shelf`` column identifies a ranking and ``place`` is the position in it. A customer's next purchase
is modelled as a mixture of the global ranking and their sub-category rankings, with each
sub-category weighted by the number of products bought from it beyond the first.

Scores decrease with position within a ranking, so only the top unpurchased products in a customer's
rankings are candidates. This avoids scoring every customer against every product.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import count_or_zero, safe_divide
from tillhouse.functions.times import time_literal
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    WindowFrame,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tillhouse.session import tasks_sized_for
from tillhouse.sources.scratch import materialize

# Weight of the global ranking, as an equivalent number of purchases from one sub-category.
_GLOBAL_WEIGHT = 4
_GLOBAL_RANKING_ID = 0
_PAGE_SIZE = 64
_CUSTOMER_RANKING_KEYS = ["customer_id", "shelf"]
_RANKING_POSITION_KEYS = ["shelf", "place"]


def get_past_purchases(
    lines: DataFrame, headers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct (customer, product) pairs from orders placed before ``cutoff``."""
    past_orders = headers.filter(F.col("order_date") < time_literal(cutoff))
    purchases = lookup_join(
        lines, past_orders.select("order_id", "customer_id"), "order_id"
    )
    return purchases.select("customer_id", "product_id").dropna().distinct()


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by ``buyers``, globally and per sub-category. ``place`` is zero-based."""
    ranking_ids = F.array(
        F.lit(_GLOBAL_RANKING_ID), F.xxhash64("category", "sub_category")
    )
    popularity = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(products, "product_id")
        .select("product_id", "buyers", F.explode(ranking_ids).alias("shelf"))
        .withColumn("rarity", -F.col("buyers"))
    )
    ranked = with_running_aggregates(
        popularity,
        ["shelf"],
        ["rarity", "product_id"],
        number=running_count(),
        upto=running_sum("buyers"),
        beyond=running_sum("buyers", WindowFrame.AFTER),
    )
    return ranked.select(
        "product_id",
        "buyers",
        "shelf",
        (F.col("number") - 1).alias("place"),
        (F.col("upto") + count_or_zero("beyond")).alias("shelf_purchases"),
    )


def _page_index() -> Column:
    return F.floor(F.col("place") / _PAGE_SIZE)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))


def _compute_affinities(ranked_purchases: DataFrame) -> DataFrame:
    """Compute each customer's affinity (``pull``) for the rankings relevant to them.

    ``taken`` is a bitmask of the positions on page 0 that the customer has already purchased.
    """
    is_global = F.col("shelf") == _GLOBAL_RANKING_ID
    affinity = F.when(is_global, 0).otherwise(
        (F.count("*") - 1) / F.max("shelf_purchases")
    )
    purchased_mask = F.bit_or(F.when(_page_index() == 0, _bit_mask(F.col("place"))))
    return (
        ranked_purchases.groupBy(*_CUSTOMER_RANKING_KEYS)
        .agg(
            affinity.alias("pull"),
            F.lit(0).alias("page"),
            purchased_mask.alias("taken"),
        )
        .filter(is_global | (F.col("pull") > 0))
    )


def _find_candidate_positions(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Find at least the top ``count`` unpurchased positions in each of a customer's rankings.

    Rankings are searched in pages of one bitmask each, so a hot key such as a guest account is
    never aggregated as a single group. A later page is needed only if the previous one has too few
    unpurchased positions.
    """
    needs_next_page = F.bit_count("taken") > _PAGE_SIZE - count
    first_pages = materialize(
        _compute_affinities(lookup_join(purchases, rankings, "product_id"))
    )
    multi_page_rankings = materialize(
        first_pages.filter(needs_next_page).select(*_CUSTOMER_RANKING_KEYS, "pull")
    )
    multi_page_purchases = lookup_join(
        purchases, multi_page_rankings.select("customer_id"), "customer_id", "left_semi"
    )
    pages = materialize(
        lookup_join(multi_page_purchases, rankings, "product_id", profile=purchases)
        .groupBy(*_CUSTOMER_RANKING_KEYS, _page_index().alias("page"))
        .agg(F.bit_or(_bit_mask(F.col("place") % _PAGE_SIZE)).alias("taken"))
    )
    next_pages = pages.filter(needs_next_page).select(
        *_CUSTOMER_RANKING_KEYS, (F.col("page") + 1).alias("page")
    )
    later_pages = lookup_join(
        next_pages, multi_page_rankings, _CUSTOMER_RANKING_KEYS
    ).join(pages, [*_CUSTOMER_RANKING_KEYS, "page"], "left")

    purchased_mask = count_or_zero("taken")
    slot = F.col("slot")
    slots = F.sequence(
        F.lit(0), F.least(F.bit_count(purchased_mask) + count, F.lit(_PAGE_SIZE)) - 1
    )
    return (
        union_by_name([first_pages, later_pages])
        .withColumn("slot", F.explode(slots))
        .filter(F.getbit(purchased_mask, slot) == 0)
        .select(
            *_CUSTOMER_RANKING_KEYS,
            "pull",
            (F.col("page") * _PAGE_SIZE + slot).alias("place"),
        )
    )


def _select_top_offers(
    candidates: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    global_affinity = safe_divide(
        F.lit(_GLOBAL_WEIGHT), rankings.agg(F.max("shelf_purchases")).scalar()
    )
    # Few distinct positions are candidates, so this is usually small enough to broadcast.
    candidate_products = materialize(
        rankings.join(
            candidates.select(_RANKING_POSITION_KEYS).distinct(),
            _RANKING_POSITION_KEYS,
            "left_semi",
        )
    )
    scored = lookup_join(candidates, candidate_products, _RANKING_POSITION_KEYS).select(
        "customer_id",
        "product_id",
        (F.col("buyers") * (F.col("pull") + global_affinity)).alias("score"),
    )
    top_per_customer = partial(
        top_per_key,
        keys=["customer_id"],
        order_by=[F.desc("score"), "product_id"],
        rank="offer_rank",
    )
    # A product can appear twice: in its sub-category ranking and, with a lower score, globally.
    deduplicated = (
        top_per_customer(scored, k=2 * count)
        .groupBy("customer_id", "product_id")
        .max("score")
    )
    top_offers = top_per_customer(
        deduplicated.withColumnRenamed("max(score)", "score"), k=count
    )
    return top_offers.select("customer_id", "offer_rank", "product_id", "score")


def recommend_products(
    purchases: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products for each customer who has bought a known product.

    Candidates are products that other customers have bought and this customer has not.
    """
    if count > _PAGE_SIZE:
        raise ValueError(f"at most {_PAGE_SIZE} offers per customer can be asked for")
    purchases = materialize(purchases)
    rankings = materialize(_rank_by_popularity(purchases, products))
    candidates = materialize(_find_candidate_positions(purchases, rankings, count))
    with tasks_sized_for(candidates.sparkSession, candidates.count()):
        return materialize(_select_top_offers(candidates, rankings, count))
