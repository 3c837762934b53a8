"""Idempotent merges of incoming rows into a target table.

The target is only ever matched against the incoming keys. When those are few enough for Spark to
broadcast, as in most micro-batches, the target is not shuffled, and its scan skips the files and
pages that cannot contain them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.dedup import distinct_ids, first_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import filter_by_keys

CHANGE_TYPE = "change_type"

_STORED = "_stored"


def get_new_rows(
    incoming_df: DataFrame, target_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each non-null key that is not yet in the target."""
    existing_keys_df = filter_by_keys(
        target_df.select(key), distinct_ids(incoming_df, key), key
    ).distinct()
    deduplicated_df = first_per_key(
        incoming_df.filter(F.col(key).isNotNull()), [key], order_by
    )
    return deduplicated_df.join(existing_keys_df, key, "left_anti").select(
        *map(quoted, incoming_df.columns)
    )


def _fields(row: Column, names: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))


def get_changed_rows(
    target_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
    comparison_columns: Sequence[str],
    tracked_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return the inserts and updates of an SCD Type 1 merge, using the latest incoming row per key.

    Rows are ordered by ``version_columns``, with null as the oldest. Incoming rows that are older
    than the target row or have a null key are ignored. If all ``comparison_columns`` match, only
    the version is updated, so the target row keeps its lineage. ``change_type`` records how a row
    last changed: ``inserted`` or ``updated``. Columns missing from either side are null there. A
    column in ``tracked_columns`` keeps its target value unless a column listed for it changes.
    """
    matched_df = filter_by_keys(target_df, distinct_ids(incoming_df, key), key)
    candidates_df = union_by_name(
        [
            matched_df.withColumn(_STORED, F.lit(True)),
            incoming_df.filter(F.col(key).isNotNull()).withColumns(
                {_STORED: F.lit(False), CHANGE_TYPE: F.lit("inserted")}
            ),
        ]
    )
    value_columns = [
        name for name in candidates_df.columns if name not in (key, _STORED)
    ]
    row = F.struct(*map(quoted, value_columns))
    version = F.struct(*version_columns)
    paired_df = candidates_df.groupBy(key).agg(
        F.max_by(row, F.when(F.col(_STORED), version)).alias("_old"),
        F.max_by(row, F.when(~F.col(_STORED), version)).alias("_new"),
    )

    old, new = F.col("_old"), F.col("_new")

    def has_changed(columns: Sequence[str]) -> Column:
        return old.isNull() | (_fields(new, columns) != _fields(old, columns))

    updated = new.withField(
        CHANGE_TYPE, F.when(old.isNull(), "inserted").otherwise("updated")
    )
    for name, columns in (tracked_columns or {}).items():
        updated = updated.withField(
            name, F.when(has_changed(columns), new[name]).otherwise(old[name])
        )
    is_current = _fields(new, version_columns) >= _fields(old, version_columns)
    resolved_df = paired_df.filter(
        is_current & has_changed([*version_columns, *comparison_columns])
    ).select(
        key,
        "_new",
        F.when(has_changed(comparison_columns), updated).otherwise(old).alias("_kept"),
    )
    merged_columns = (
        f"{'_new' if name in version_columns else '_kept'}.{quoted(name)}"
        for name in value_columns
    )
    return resolved_df.select(key, *merged_columns)


def upsert(
    target_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
    comparison_columns: Sequence[str],
) -> DataFrame:
    """Return all of ``target_df`` with the changes from :func:`get_changed_rows` applied."""
    changed_df = get_changed_rows(
        target_df, incoming_df, key, version_columns, comparison_columns
    )
    return union_by_name(
        [target_df.join(changed_df.select(key), key, "left_anti"), changed_df]
    )
