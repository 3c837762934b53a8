"""Skew-aware equi-joins that salt hot keys in proportion to their row counts.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from
a shuffle. A side that was just deduplicated or aggregated by the join key does not, and that is the
usual case here. These joins therefore detect hot keys themselves and salt only those. Null keys
never match, as in SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.sources.scratch import materialize

_MAX_HOT_KEYS = 500
_SKETCH_SIZE = 20_000
_SMALL_ROW_COUNT = 1_000
_MAX_RANGES = 32
_HASH_OF_NULL = 42
_KEYS_PER_MASK = 4
_MAX_MASKS = 2**20

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 4


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


class KeyProfile(NamedTuple):
    """A table's row count and the estimated counts of its most frequent keys, by key hash.

    Used only for join planning: keys that are not listed are still joined in full.
    """

    rows: int
    commonest: Mapping[int, int]

    def partners(self, key_hash: int) -> int:
        """Return the fan-out of one row with this key when joined to this table."""
        return 1 if key_hash == _HASH_OF_NULL else self.commonest.get(key_hash, 1)

    def joined(self, other: KeyProfile) -> KeyProfile:
        """Estimate the profile of the join result, assuming one row per unlisted key."""
        keys = self.commonest.keys() | other.commonest.keys()
        counts = {key: self.commonest.get(key, 1) * other.partners(key) for key in keys}
        unlisted_count = max(
            side.rows - sum(side.commonest.values()) for side in (self, other)
        )
        return KeyProfile(max(unlisted_count, 0) + sum(counts.values()), counts)

    def pieces(self, reference_df: DataFrame) -> dict[int, int]:
        """Return the salt bucket count for each key that would fill more than half a task."""
        rows_per_task = self.rows / int(
            reference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = {
            key: count
            for key, count in self.commonest.items()
            if count > max(rows_per_task / 2, 1)
        }
        if hot_keys and is_broadcastable(reference_df):
            hot_keys = {
                key: count
                for key, count in hot_keys.items()
                if count > _SMALL_ROW_COUNT
            }
        bucket_size = max(rows_per_task / _SALT_BUCKETS_PER_TASK, 1)
        return {key: math.ceil(count / bucket_size) for key, count in hot_keys.items()}


def key_profiles(rows: DataFrame, *keys: str | Sequence[str]) -> list[KeyProfile]:
    """Profile all keys in a single pass, using a fixed-size top-k sketch for each."""
    sketch_args = F.lit(_MAX_HOT_KEYS), F.lit(_SKETCH_SIZE)
    sketches = (
        F.call_function("approx_top_k", F.xxhash64(*_as_key_list(key)), *sketch_args)
        for key in keys
    )
    row_count, *top_k_results = rows.agg(F.count("*"), *sketches).first()
    return [KeyProfile(row_count, dict(top_keys)) for top_keys in top_k_results]


def profile_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count: str
) -> KeyProfile:
    """Build a profile from precomputed per-key counts, without scanning the underlying rows."""
    top_keys = (
        counts_df.orderBy(F.desc(count))
        .select(F.xxhash64(*keys), count)
        .take(_MAX_HOT_KEYS)
    )
    return KeyProfile(counts_df.agg(F.sum(count)).first()[0] or 0, dict(top_keys))


def _as_key_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


class _SaltPlan(NamedTuple):
    """A plan to salt one side's hot keys and replicate the other side's rows to every bucket."""

    keys: list[str]
    pieces: Mapping[int, int]
    salt: str

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.pieces)

    def count(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.pieces.items())
        return F.when(
            self.is_hot(), F.expr(f"map({entries})")[F.xxhash64(*self.keys)]
        ).otherwise(1)

    def deal_by_partition(self, rows: DataFrame) -> DataFrame:
        """Salt by partition id. Reads no extra columns, but cannot split an input partition."""
        return rows.withColumn(self.salt, F.spark_partition_id() % self.count())

    def deal_by_row(self, rows: DataFrame) -> DataFrame:
        """Salt per row, spreading even exact duplicates. Sorts hot rows for deterministic retries."""
        row_struct = F.struct(*map(quoted, rows.columns))
        sorted_df = rows.sortWithinPartitions(F.when(self.is_hot(), row_struct))
        salt_value = F.pmod(F.hash(F.monotonically_increasing_id()), self.count())
        return sorted_df.withColumn(self.salt, salt_value)

    def copy(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self.count() - 1))
        )


def _align_key_types(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast join keys to the types in ``reference_df``, since a key's hash depends on its type."""
    types = dict(rows.dtypes)
    target_types = dict(reference_df.dtypes)
    casts = {
        key: F.col(key).try_cast(target_types[key])
        for key in keys
        if types[key] != target_types[key]
    }
    return rows.withColumns(casts) if casts else rows


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    Spark broadcasts either side if it is small. Otherwise the hot keys of ``rows`` are salted.
    To avoid a scan of ``rows``, pass its ``profile`` or a cheaper DataFrame with similar keys.
    """
    keys = _as_key_list(on)
    lookup_df = _align_key_types(lookup_df, rows, keys)
    profile = rows if profile is None else profile
    profile_is_df = isinstance(profile, DataFrame)
    if is_broadcastable(lookup_df) or profile_is_df and is_broadcastable(profile):
        return rows.join(lookup_df, keys, how)
    bucket_counts = (
        key_profiles(profile, keys)[0] if profile_is_df else profile
    ).pieces(lookup_df)
    if not bucket_counts:
        return rows.join(lookup_df, keys, how)
    plan = _SaltPlan(keys, bucket_counts, "_salt")
    joined_df = plan.deal_by_partition(rows).join(
        plan.copy(lookup_df), [*keys, plan.salt], how
    )
    return joined_df.drop(plan.salt)


def _plan_salt_buckets(
    left: KeyProfile, right: KeyProfile, reference_df: DataFrame
) -> tuple[dict, dict]:
    """Plan a near-square grid of salt buckets for each hot key to minimize row replication."""
    left_buckets, right_buckets = {}, {}
    for key, num_buckets in left.joined(right).pieces(reference_df).items():
        left_count = left.commonest.get(key, 1)
        right_count = right.partners(key)
        left_buckets[key] = min(
            max(round(math.sqrt(num_buckets * left_count / right_count)), 1),
            num_buckets,
            left_count,
        )
        right_buckets[key] = min(
            math.ceil(num_buckets / left_buckets[key]), right_count
        )
    return tuple(
        {key: n for key, n in side.items() if n > 1}
        for side in (left_buckets, right_buckets)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profiles: tuple[KeyProfile, KeyProfile] | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys on either or both sides.

    Neither side is broadcast: each may be a join result whose size Spark can badly underestimate.
    Pass ``profiles`` to avoid scanning the inputs. For a left join, the right profile must be
    accurate: its hot keys are assumed to match, so their unmatched replicas are dropped.
    """
    keys = _as_key_list(on)
    right = _align_key_types(right, left, keys)
    profiles = profiles or [key_profiles(side, keys)[0] for side in (left, right)]
    left_plan, right_plan = map(
        _SaltPlan,
        [keys] * 2,
        _plan_salt_buckets(*profiles, left),
        ("_tile_row", "_tile_column"),
    )
    if left_plan.pieces:
        left = left_plan.deal_by_row(left)
    if right_plan.pieces:
        left, right = right_plan.copy(left), right_plan.deal_by_row(right).withColumn(
            "_met", F.lit(True)
        )
    if left_plan.pieces:
        right = left_plan.copy(right)

    salt_columns = [plan.salt for plan in (left_plan, right_plan) if plan.pieces]
    joined_df = left.join(right.hint("merge"), keys + salt_columns, how)
    if how == "left" and right_plan.pieces:
        has_null_key = reduce(or_, map(F.isnull, keys))
        keep_unmatched = (has_null_key | ~right_plan.is_hot()) & (
            F.col(right_plan.salt) == 0
        )
        joined_df = joined_df.filter(F.col("_met") | keep_unmatched)
    return joined_df.drop("_met", *salt_columns)


def build_key_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate covering all ``keys`` that lets a Parquet scan skip files and pages.

    Small key sets are matched by value. Larger sets use one min/max range per key prefix,
    so that an unusually formatted id does not widen the range of the regular ids.
    """
    non_null_df = keys.select(key).dropna()
    for group_key in (F.col(key), F.left(F.col(key).cast("string"), F.lit(3))):
        ranges = (
            non_null_df.groupBy(group_key)
            .agg(F.min(key), F.max(key))
            .take(_MAX_RANGES + 1)
        )
        if len(ranges) <= _MAX_RANGES:
            return reduce(
                or_,
                (F.col(key).between(*bounds) for _, *bounds in ranges),
                F.lit(False),
            )
    return F.lit(True)


def build_bloom_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter for a key set too large to broadcast. Applying it needs no shuffle.

    Each key sets one bit in a bounded bitmap. There are no false negatives; false positives are
    about 1 in 16, rising beyond four million keys. The filtered key must have the same type.
    """
    num_masks = min(keys.count() // _KEYS_PER_MASK + 1, _MAX_MASKS)
    slot = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(num_masks))
    bit_index = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    masks_df = materialize(
        keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_mask"))
    )
    might_contain = (slot == F.col("_slot")) & (F.getbit("_mask", bit_index) == 1)
    return lambda rows: rows.join(F.broadcast(masks_df), might_contain, "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join stored ``rows`` to the distinct ``keys``, using data skipping where possible."""
    pruned_df = (
        rows
        if is_broadcastable(rows)
        else rows.filter(build_key_range_filter(keys, key))
    )
    return lookup_join(pruned_df, keys.select(key), key, "left_semi").select(
        *map(quoted, rows.columns)
    )


def suffix_conflicting_columns(
    rows: DataFrame, left_columns: Collection[str], key: str, suffix: str
) -> DataFrame:
    """Suffix the non-key columns on the right side of a join that conflict with ``left_columns``."""
    renames = {
        name: name + suffix
        for name in rows.columns
        if name in left_columns and name != key
    }
    return rows.withColumnsRenamed(renames)
