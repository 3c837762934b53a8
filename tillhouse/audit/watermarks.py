"""Reconcile watermarks and their write history against the execution log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.runs import is_successful
from tillhouse.functions.times import time_literal
from tillhouse.layout import INITIAL_WATERMARK
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    as_of_join,
    nearest_non_null,
    with_running_aggregates,
)

_WATERMARK_COLUMN = "last_processed_timestamp"
_STEP_RUN_KEY = ["process_name", "batch_id"]


def find_missed_watermark_updates(log: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return successful executions that did not save a watermark.

    ``fallback_timestamp`` is the earlier watermark that the next run resumed from.
    """
    saved_df = writes_df.filter(F.col(_WATERMARK_COLUMN).isNotNull()).withColumnRenamed(
        "last_batch_id", "batch_id"
    )
    entry_columns = ("execution_id", "batch_id", "process_name", "start_time")
    successful_df = log.filter(is_successful()).select(*entry_columns)
    missed_df = lookup_join(
        successful_df,
        saved_df.select(*_STEP_RUN_KEY).distinct(),
        _STEP_RUN_KEY,
        "left_anti",
    )
    watermarks_df = saved_df.select("process_name", _WATERMARK_COLUMN).distinct()
    fallback = F.coalesce(
        F.col("older")[_WATERMARK_COLUMN], time_literal(INITIAL_WATERMARK)
    )
    return as_of_join(
        missed_df,
        watermarks_df,
        ["process_name"],
        "start_time",
        _WATERMARK_COLUMN,
        "older",
    ).select(*entry_columns, fallback.alias("fallback_timestamp"))


def with_watermark_check(log: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Return each execution's outcome and whether its run set the step's current watermark."""
    return lookup_join(log, watermarks_df, "process_name", "left").select(
        "process_name",
        "layer",
        "status",
        "rows_processed",
        F.col("last_batch_id").eqNullSafe(F.col("batch_id")).alias("watermark_set"),
        "error_message",
    )


def detect_watermark_resets(writes_df: DataFrame) -> DataFrame:
    """Flag whether the watermark of each step and run was later reset manually (``was_reset``)."""
    forward_filled_df = with_running_aggregates(
        writes_df,
        ["process_name"],
        ["write_no"],
        batch_id=nearest_non_null("last_batch_id"),
    )
    was_reset = F.bool_or(F.isnull("last_batch_id") | F.isnull(_WATERMARK_COLUMN))
    return forward_filled_df.groupBy(*_STEP_RUN_KEY).agg(was_reset.alias("was_reset"))
