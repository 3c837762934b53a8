"""Skew-resistant running aggregates over ordered rows.

A window partitioned by customer or process sends all rows for a key to one task. Here the rows are
range-partitioned evenly instead. Each partition computes its own window, and the carry-over from a
key's other partitions comes from partial aggregates with one row per partition and key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

_DECIMAL_TYPE = "decimal(38,6)"


class WindowFrame(Enum):
    """The rows that a running aggregate covers, relative to the current row."""

    THROUGH = "earlier rows and this one"
    BEFORE = "earlier rows"
    AFTER = "later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate for :func:`with_running_aggregates`. It is null if its frame has no values."""

    value: Column
    span: WindowFrame
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(local: Column, carried: Column) -> Column:
    return F.coalesce(local + carried, local, carried)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def running_sum(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(as_column(value), frame, F.sum, _null_safe_add)


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(as_column(value), frame, F.max, F.greatest)


def nearest_non_null(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Return an aggregate for the non-null value in the frame closest to the current row."""
    return RunningAggregate(as_column(value), frame, _last_non_null, F.coalesce)


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    """Build the window. ``AFTER`` reverses the sort, as a shrinking frame takes quadratic time."""
    direction = F.desc if frame is WindowFrame.AFTER else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if frame is WindowFrame.THROUGH else -1
    )


def _partial_aggregate(aggregate: RunningAggregate, order_by: Sequence[str]) -> Column:
    """Return one partition's contribution to the aggregate in the other partitions."""
    if aggregate.fold is not _last_non_null:
        return aggregate.fold(aggregate.value)
    boundary_fn = F.min_by if aggregate.span is WindowFrame.AFTER else F.max_by
    return boundary_fn(
        aggregate.value, F.when(aggregate.value.isNotNull(), F.struct(*order_by))
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, in ascending order with nulls first.

    Null keys form their own group; without keys, all rows form one group. Tied rows stay in the
    same partition, so ``order_by`` should be unique, or nearly unique, within a key.
    """
    repartitioned_df = rows.repartitionByRange(*keys, *order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    join_key = F.struct("_slice", *keys).alias("_piece")

    partial_exprs = []
    carry_exprs = []
    local_exprs = []
    combined_exprs = []
    for name, aggregate in aggregates.items():
        carry_frame = (
            WindowFrame.AFTER
            if aggregate.span is WindowFrame.AFTER
            else WindowFrame.BEFORE
        )
        carry_window = _build_window_spec(keys, ["_slice"], carry_frame)
        local_window = _build_window_spec(["_slice", *keys], order_by, aggregate.span)
        partial_exprs.append(_partial_aggregate(aggregate, order_by).alias(name))
        carry_exprs.append(
            aggregate.fold(F.col(name)).over(carry_window).alias(f"_carried_{name}")
        )
        local_exprs.append(
            aggregate.fold(aggregate.value).over(local_window).alias(name)
        )
        combined_exprs.append(
            aggregate.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        )

    # Only a partition's first and last keys can have carry-over: at most two rows per partition.
    carry_df = (
        materialized_df.groupBy("_slice", *keys)
        .agg(*partial_exprs)
        .select(join_key, *carry_exprs)
        .dropna(how="all", subset=[f"_carried_{name}" for name in aggregates])
    )
    return (
        materialized_df.select("*", join_key, *local_exprs)
        .join(F.broadcast(carry_df), "_piece", "left")
        .select(*rows.columns, *combined_exprs)
    )


def with_quantile_scores(
    rows: DataFrame, num_quantiles: int, **metrics: Column
) -> DataFrame:
    """Add an exact quantile score from 1 to ``num_quantiles`` for each non-null metric.

    A value with k of the n rows strictly below it scores ``1 + floor(num_quantiles * k / n)``. Only
    distinct values are sorted; rows are then compared with the few resulting quantile boundaries.
    """
    rows = materialize(rows)
    values = {name: metric.cast(_DECIMAL_TYPE) for name, metric in metrics.items()}
    unpivoted_df = rows.withColumns(values).unpivot([], list(values), "score", "value")
    cumulative_df = with_running_aggregates(
        unpivoted_df.groupBy("score", "value").count(),
        ["score"],
        ["value"],
        upto=running_sum("count"),
    )
    scaled_count = F.col("upto") * num_quantiles
    row_count = rows.count()
    boundary_exprs = (
        F.min(F.when(scaled_count >= i * row_count, F.col("value")))
        for i in range(1, num_quantiles)
    )
    boundaries = dict(
        cumulative_df.groupBy("score").agg(F.array(*boundary_exprs)).collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (values[name] > boundary).cast("int")
                for boundary in boundaries.get(name, ())
            ),
            F.lit(1),
        )

    return rows.withColumns({name: compute_score(name) for name in values})


def as_of_join(
    rows: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    valid_from: str,
    output_column: str,
) -> DataFrame:
    """Add the version of each row's key in effect at its timestamp, as struct ``output_column``.

    Selects the latest ``valid_from`` at or before ``time_column``, or null if there is none.
    ``versions_df`` must have one row per key and ``valid_from``. Both sides are sorted into one
    timeline, which avoids join fan-out when a key has many rows and many versions.
    """
    version_struct = F.struct(
        *(column for column in versions_df.columns if column not in keys)
    )
    changes_df = versions_df.dropna(subset=[*keys, valid_from]).select(
        *keys, F.col(valid_from).alias("_at"), version_struct.alias("_version")
    )
    # Version rows have a null _probe, so they sort before probe rows with the same timestamp.
    probe_df = rows.withColumns(
        {"_at": F.col(time_column), "_probe": F.xxhash64(*rows.columns)}
    )
    timeline_df = with_running_aggregates(
        union_by_name([probe_df, changes_df]),
        keys,
        ["_at", "_probe"],
        **{output_column: nearest_non_null("_version")},
    )
    return timeline_df.filter(F.col("_probe").isNotNull()).select(
        *rows.columns, output_column
    )
