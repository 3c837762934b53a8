"""Deduplication and top-k selection. Map-side reduction keeps shuffles small for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, quoted


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(
        *(quoted(name) for name in rows.columns if name not in keys)
    )
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*map(quoted, rows.columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Null keys form their own group, and nulls sort first."""
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Null keys form their own group, and nulls sort first."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def first_rows(
    rows: DataFrame, key: str, *columns: str, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return ``columns`` from the first row per non-null key. ``order_by`` must have no ties.

    Each column is aggregated separately so that Spark can prune those unused downstream.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    agg_exprs = (F.min_by(name, sort_key).alias(name) for name in columns)
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(*agg_exprs)


def distinct_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return rows.select(key).filter(F.col(key).isNotNull()).distinct()


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies the limit within each task before the shuffle (``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def top_k_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank: str
) -> DataFrame:
    """Return the global top ``k`` rows, numbered from 1. Only those move to a single partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")
