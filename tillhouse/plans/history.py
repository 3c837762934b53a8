"""Slowly changing dimension (SCD) Type 2 history: each row version and its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layout import Source
from tillhouse.operators.dedup import first_rows, last_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordered import (
    WindowFrame,
    nearest_non_null,
    running_count,
    with_running_aggregates,
)


def build_scd2_history(
    snapshot: DataFrame, updates: DataFrame, source: Source
) -> DataFrame:
    """Build one row per version of each id from an initial snapshot and timestamped updates.

    No-op updates do not create a version. ``valid_from`` is null for the snapshot row and
    ``valid_to`` is null for the current version. Validity periods have no gaps or overlaps.
    """
    key, attributes = source.key, source.attributes
    dated_updates = updates.withColumnRenamed("modified_at", "valid_from").dropna(
        subset=[key, "valid_from"]
    )
    states = union_by_name(
        [
            first_rows(snapshot, key, *attributes),
            last_per_key(dated_updates, [key, "valid_from"], ["row_no"]),
        ]
    ).select(key, "valid_from", F.struct(*attributes).alias("state"))

    previous_state = nearest_non_null("state", WindowFrame.BEFORE)
    with_previous = with_running_aggregates(
        states, [key], ["valid_from"], before=previous_state
    )
    changes = with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = with_running_aggregates(
        changes,
        [key],
        ["valid_from"],
        version_no=running_count(),
        valid_to=nearest_non_null("valid_from", WindowFrame.AFTER),
    )
    return versions.select(
        key,
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
