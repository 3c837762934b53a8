"""Mix sources by target weight, fitting whole documents to each source's word budget.

Each source is repeated in full as many times as its budget allows. Filling the remainder is a
subset-sum problem in which documents of equal length are interchangeable. It is solved as a bounded
knapsack over the source's exact length histogram, and documents are then sampled in seeded order.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, pack_rows, build_key_columns, encode_utf8
from tillhouse.llm.stages import checkpoint_stage, stored
from tillhouse.llm.tasks import map_partition_rows, make_scalar_udf
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    WindowFrame,
    running_count,
    running_sum,
    with_running_aggregates,
)

_KNAPSACK_WORDS = 1 << 16


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Allocate the same fraction of each length, carrying rounding remainders to shorter ones."""
    total_words = sum(length * count for length, count in zip(lengths, counts))
    quotas = []
    cumulative_words = 0
    allocated_words = 0
    for length, count in zip(lengths, counts):
        cumulative_words += length * count
        quotas.append(
            min(
                count,
                (cumulative_words * budget // total_words - allocated_words) // length,
            )
        )
        allocated_words += quotas[-1] * length
    return quotas


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, so that every number up to ``count`` is a subset sum."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def _bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Return per-length counts whose word total is closest to ``budget``; ties go to the smaller.

    Bit n of the ``reachable`` bitset is set if a subset of the batches seen so far sums to n.
    """
    range_mask = (2 << 2 * budget) - 1
    reachable, steps = 1, []
    # Iterate in hash order, so that stopping at the first exact fit adds no length bias.
    for i in sorted(range(len(lengths)), key=lambda i: lengths[i] * 0x9E3779B1 % 2**32):
        for batch_size in _binary_split(min(counts[i], 2 * budget // lengths[i])):
            next_reachable = (
                reachable | reachable << batch_size * lengths[i]
            ) & range_mask
            if next_reachable != reachable:
                steps.append((i, batch_size, reachable))
                reachable = next_reachable
        if reachable >> budget & 1:
            break

    lower_sum = (reachable & (2 << budget) - 1).bit_length() - 1
    upper_bits = reachable >> budget
    excess = (upper_bits & -upper_bits).bit_length() - 1
    remaining = (
        budget + excess if upper_bits and excess < budget - lower_sum else lower_sum
    )
    quotas = [0] * len(lengths)
    for i, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            quotas[i] += batch_size
            remaining -= batch_size * lengths[i]
    return quotas


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """Return how many documents to sample per length. Lengths must be positive and descending.

    Most of a large budget is allocated proportionally, which preserves the length distribution.
    The knapsack fills only the remainder, so its table does not grow with the source.
    """
    bulk_quotas = _allocate_proportionally(
        lengths, counts, max(budget - _KNAPSACK_WORDS, 0)
    )
    remaining = budget - sum(
        length * quota for length, quota in zip(lengths, bulk_quotas)
    )
    extra_quotas = _bounded_knapsack(
        lengths, [n - quota for n, quota in zip(counts, bulk_quotas)], remaining
    )
    return [a + b for a, b in zip(bulk_quotas, extra_quotas)]


def _fit_sources(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (source_key, budget), histogram in groupby(rows, itemgetter(0, 1)):
        _, _, lengths, counts = zip(*histogram)
        for length, quota in zip(lengths, fit_budget(lengths, counts, budget)):
            yield source_key, length, quota


def _with_source_key(rows: DataFrame) -> DataFrame:
    """Replace ``source`` with the null-safe join key ``origin``."""
    return rows.withColumn("origin", F.struct("source")).drop("source")


class SourceMixer:
    """Builds a weighted mix of the sources in ``docs``.

    Document sizes are whitespace-separated word counts, computed once. A null text has size 0, and
    a null source is treated as a separate source. Rows with null or duplicate ids are included.
    """

    def __init__(self, docs: DataFrame):
        count_words = make_scalar_udf(
            docs.sparkSession, lambda text: len(text.split()), "long"
        )
        sizes = docs.select(
            "doc_id",
            "source",
            *build_key_columns("source"),
            count_words(encode_utf8()).alias("size")
        )
        self._docs = docs
        self._sizes = stored(
            _with_source_key(sizes).withColumn("copy", F.monotonically_increasing_id())
        )
        self._sources = stored(
            self._sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )

    def cyclic_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by name, nulls last."""
        sources = self._sources.select("source", F.isnull("source").alias("last"))
        ranked = with_running_aggregates(
            sources, [], ["last", "source"], place=running_count()
        )
        weight = F.lit([float(weight) for weight in cycle])[
            (F.col("place") - 1) % len(cycle)
        ]
        return ranked.select("source", weight.alias("weight"))

    def targets(
        self, weights: DataFrame, budget_share: float, most_repeats: int
    ) -> DataFrame:
        """Return each ``source`` with its ``source_size`` and ``target`` word count.

        The budget is ``budget_share`` times the total word count. Each target is capped at
        ``most_repeats`` times the source size, and the excess is redistributed to the other
        sources by weight. A source without a positive weight gets a target of 0.
        """
        sources = _with_source_key(self._sources).join(
            _with_source_key(weights), "origin", "left"
        )
        sources = stored(
            sources.withColumn("limit", F.col("source_size") * float(most_repeats))
        )
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, F.col("weight")))
        ).first()

        # Water-filling: sources reach their caps in this order. Each row assumes earlier sources
        # are capped and splits the remaining budget; the true words-per-weight rate is the maximum.
        running_totals = with_running_aggregates(
            sources.filter("weight > 0").withColumn(
                "full_at", F.col("limit") / F.col("weight")
            ),
            [],
            ["full_at", "origin"],
            spent=running_sum("limit", WindowFrame.BEFORE),
            served=running_sum("weight", WindowFrame.BEFORE),
        ).fillna(0, ["spent", "served"])
        remaining_budget = budget_share * (total_words or 0) - F.col("spent")
        candidate_rate = F.try_divide(remaining_budget, total_weight - F.col("served"))
        words_per_weight = running_totals.agg(F.max(candidate_rate)).first()[0] or 0.0
        target = F.least("limit", words_per_weight * F.greatest("weight", F.lit(0.0)))
        return sources.select("origin.source", "source_size", target.alias("target"))

    def plan(self, targets: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``size``, its source's size and target, and its ``repeats`` in the mix.

        Documents with no words are never sampled. The plan is deterministic for a given input and
        seed.
        """
        return checkpoint_stage(
            self._docs.sparkSession, lambda: self._plan(targets, seed)
        )

    def mixed(self, plan: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with all their columns, repeated according to ``plan``."""
        deduped = pack_rows(self._docs, "source").dropDuplicates(DOC_KEY)
        sampled = lookup_join(
            plan.filter("repeats > 0").select(*DOC_KEY, "repeats"), deduped, DOC_KEY
        )
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select(
            "row.*"
        )

    def _plan(self, targets: DataFrame, seed: int) -> DataFrame:
        target_words = F.round("target").cast("long")
        source_size = F.greatest("source_size", F.lit(1))
        sources = _with_source_key(targets).withColumns(
            {
                "passes": F.call_function("div", target_words, source_size),
                "remaining": target_words % source_size,
            }
        )
        histogram = self._sizes.filter("size > 0").groupBy("origin", "size").count()
        solver_input = histogram.join(sources, "origin").select(
            "origin", "remaining", "size", "count"
        )
        quotas = map_partition_rows(
            solver_input.repartition("origin").sortWithinPartitions(
                "origin", F.desc("size")
            ),
            _fit_sources,
            "origin struct<source: string>, size long, take long",
        )

        hashed = self._sizes.withColumn("draw", F.xxhash64(F.lit(seed), "row_hash"))
        ranked = with_running_aggregates(
            hashed, ["origin", "size"], ["draw", "copy"], place=running_count()
        )
        ranked = lookup_join(
            ranked, stored(quotas), ["origin", "size"], "left", profile=self._sizes
        )
        is_sampled = F.col("place") <= F.col("take")
        repeats = F.when(
            F.col("size") > 0, F.col("passes") + is_sampled.cast("long")
        ).otherwise(0)
        planned = lookup_join(ranked, sources, "origin", profile=self._sizes)
        return planned.withColumn("repeats", repeats).select(
            "doc_id",
            *DOC_KEY,
            "origin.source",
            "size",
            "source_size",
            "target",
            "repeats"
        )
