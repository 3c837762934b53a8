"""Detect steps that started while another run was writing to the same layer.

Uses a sweep line to avoid pairwise comparisons. Start and end events are sorted within each
layer, and a running count of active executions is queried at each start time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import (
    WindowFrame,
    running_max,
    running_sum,
    with_running_aggregates,
)

# Tie-break order for equal timestamps: ends, then starts, then count queries (_READING).
_END, _START, _READING = range(3)
_EVENT_ORDER_COLUMNS = ["at", "kind", "execution_id"]


def _build_timeline(log: DataFrame) -> DataFrame:
    """Explode each log entry into start, end and query events.

    Entries with a null end time or a non-positive duration produce only the query event.
    """

    def build_event(kind: int, time_column: str, delta: int) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(time_column).alias("at"),
            F.lit(delta).alias("change"),
        )

    events = F.array(
        build_event(_END, "end_time", -1),
        build_event(_START, "start_time", 1),
        build_event(_READING, "start_time", 0),
    )
    has_positive_duration = F.col("end_time") > F.col("start_time")
    return (
        log.select("*", F.inline(events))
        .filter(has_positive_duration | (F.col("kind") == _READING))
        .withColumn("until", F.when(F.col("kind") == _START, F.col("end_time")))
        .select(
            "layer",
            "batch_id",
            "process_name",
            "change",
            "until",
            *_EVENT_ORDER_COLUMNS
        )
    )


def find_blocked_starts(log: DataFrame) -> DataFrame:
    """Return executions that started while other runs were active in the same layer.

    ``free_at`` is the latest end time among the blocking executions. It comes from ``leader``,
    the execution with the running maximum end time, unless that execution belongs to the same
    run. In that case it comes from ``runner_up``: the running maximum of the earlier end time
    whenever a starting execution is compared with a ``leader`` from a different run.
    """
    batch_id = F.col("batch_id")
    end_time = F.col("until")
    max_end_batch_id = F.col("leader.batch_id")
    max_end_time = F.col("leader.until")
    batch_counts_df = with_running_aggregates(
        _build_timeline(log),
        ["layer", "batch_id"],
        _EVENT_ORDER_COLUMNS,
        own=running_sum("change"),
    )
    layer_counts_df = with_running_aggregates(
        batch_counts_df,
        ["layer"],
        _EVENT_ORDER_COLUMNS,
        under_way=running_sum("change"),
        leader=running_max(
            F.when(end_time.isNotNull(), F.struct(end_time, batch_id)),
            WindowFrame.BEFORE,
        ),
    )

    is_blocked = (F.col("kind") == _READING) & (F.col("blocker_count") > 0)
    is_other_batch_start = end_time.isNotNull() & (batch_id != max_end_batch_id)
    blocker_counts_df = layer_counts_df.withColumn(
        "blocker_count", F.col("under_way") - F.col("own")
    )
    ranked_df = with_running_aggregates(
        blocker_counts_df.filter(is_blocked | is_other_batch_start),
        ["layer"],
        _EVENT_ORDER_COLUMNS,
        runner_up=running_max(
            F.when(is_other_batch_start, F.least(end_time, max_end_time))
        ),
    )
    return ranked_df.filter(is_blocked).select(
        "execution_id",
        "layer",
        "process_name",
        F.col("at").alias("start_time"),
        "blocker_count",
        F.when(batch_id != max_end_batch_id, max_end_time)
        .otherwise(F.col("runner_up"))
        .alias("free_at"),
    )
