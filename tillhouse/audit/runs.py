"""Run and step metrics from the execution log: outcomes, performance and row volumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import (
    classify_against_baseline,
    count_or_zero,
    safe_divide,
)
from tillhouse.functions.times import truncate_to_month, seconds_between
from tillhouse.layout import FAILED, STEPS, SUCCESS
from tillhouse.operators.dedup import top_k_rows
from tillhouse.operators.ordered import (
    WindowFrame,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize

_EXACT_COUNT_TYPE = "decimal(28,0)"


def is_successful() -> Column:
    return F.col("status") == SUCCESS


def is_failed() -> Column:
    return F.col("status") == FAILED


def get_latest_entries(log: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recently started executions, including unfinished ones."""
    entries_df = log.select(
        "execution_id", "process_name", "status", "start_time", "rows_processed"
    )
    return top_k_rows(
        entries_df, [F.desc("start_time"), "execution_id"], count, "recency_rank"
    )


def outcomes(log: DataFrame) -> DataFrame:
    """Return one row per run, with its first error and the first step that has not succeeded."""
    incomplete_conditions = {
        step.name: ~F.bool_or(is_successful() & (F.col("process_name") == step.name))
        for step in STEPS
    }
    failure_order = F.when(is_failed(), F.struct("start_time", "execution_id"))
    resume_step = first_matching_label(incomplete_conditions)
    outcome_conditions = {SUCCESS: resume_step.isNull(), FAILED: F.bool_or(is_failed())}
    outcome = first_matching_label(outcome_conditions, otherwise="UNFINISHED")
    return log.groupBy("batch_id").agg(
        F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"),
        F.count("*").alias("step_count"),
        count_or_zero(F.sum("rows_processed")).alias("rows_processed"),
        outcome.alias("outcome"),
        resume_step.alias("resume_step"),
        F.min_by("error_message", failure_order).alias("error_message"),
    )


def monthly_performance(log: DataFrame) -> DataFrame:
    """Compute failure counts, exact duration percentiles and throughput by step and month.

    Duration and throughput metrics include only successful executions with a positive duration.
    """
    group_keys = ["process_name", "run_month"]
    duration = seconds_between("start_time", "end_time")
    entries_df = log.select(
        "process_name",
        truncate_to_month("start_time").alias("run_month"),
        "execution_id",
        "status",
        "rows_processed",
        F.when(is_successful() & (duration > 0), duration).alias("seconds"),
    )
    has_duration = F.col("seconds").isNotNull()
    ranked_df = with_running_aggregates(
        entries_df,
        group_keys,
        ["seconds", "execution_id"],
        place=running_sum(has_duration.cast("int")),
        slower=running_sum(has_duration.cast("int"), WindowFrame.AFTER),
    )

    def percentile(percent: int) -> Column:
        rank = F.col("place")
        total_count = F.col("place") + count_or_zero("slower")
        return F.min(
            F.when(rank * 100 >= total_count * percent, F.col("seconds"))
        ).cast("double")

    timed_row_count = F.sum(
        F.when(has_duration, count_or_zero("rows_processed")).cast(_EXACT_COUNT_TYPE)
    )
    return ranked_df.groupBy(*group_keys).agg(
        F.count("*").alias("executions"),
        F.count_if(is_failed()).alias("failures"),
        F.count("seconds").alias("timed_count"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        safe_divide(timed_row_count, F.sum("seconds")).alias("rows_per_second"),
    )


def detect_volume_anomalies(log: DataFrame, baseline_runs: int = 10) -> DataFrame:
    """Classify each successful execution's row count against the step's trailing average.

    The baseline covers the previous ``baseline_runs`` successes. Their sum is computed as the
    difference of two running totals, which keeps every comparison exact.
    """
    entry_columns = ["execution_id", "process_name", "start_time", "rows_processed"]
    row_count = F.col("rows_processed").cast(_EXACT_COUNT_TYPE)
    entries_df = materialize(
        with_running_aggregates(
            log.filter(is_successful() & row_count.isNotNull()).select(*entry_columns),
            ["process_name"],
            ["start_time", "execution_id"],
            place=running_count(),
            so_far=running_sum(row_count),
        )
    )
    prior_total = F.col("so_far") - row_count
    lagged_totals_df = entries_df.select(
        "process_name",
        (F.col("place") + baseline_runs).alias("place"),
        prior_total.alias("older"),
    )
    baseline_sum = prior_total - F.col("older")
    return entries_df.join(lagged_totals_df, ["process_name", "place"], "left").select(
        *entry_columns,
        safe_divide(baseline_sum, F.lit(baseline_runs)).alias("baseline_rows"),
        classify_against_baseline(row_count * baseline_runs, baseline_sum).alias(
            "verdict"
        ),
    )
