"""Failure analysis: recurring errors, outage durations and likely root causes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.runs import is_failed, is_successful
from tillhouse.audit.watermarks import detect_watermark_resets
from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.money import count_or_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import seconds_between, time_literal
from tillhouse.layout import INITIAL_WATERMARK
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    WindowFrame,
    nearest_non_null,
    running_sum,
    with_running_aggregates,
)

_START_ORDER_COLUMNS = ["start_time", "execution_id"]


class Diagnosis(NamedTuple):
    root_cause: str
    fault: str
    usual_fix: str


# Maps error message regexes to diagnoses. Order matters: the first match is used.
KNOWN_ERRORS = {
    r"watermark|execution.log|audit (table|zone|log)|checkpoint": Diagnosis(
        "audit_state",
        "audit_unavailable",
        "Check that the audit zone is writable, then set the watermark to the newest loaded row.",
    ),
    r"column absent|(missing|no such|unknown|unresolved).column|KeyError": Diagnosis(
        "schema",
        "missing_column",
        "Compare the file's header with the expected columns and rename the drifted one back.",
    ),
    r"too (many|few) fields|malformed|bad quoting|readable header|is stored as": Diagnosis(
        "schema",
        "malformed_file",
        "Quarantine the lines that do not fit the header and ask the sender for a corrected file.",
    ),
    r"given twice|duplicate|unique constraint": Diagnosis(
        "data_quality",
        "duplicate_key",
        "Find the repeated id in the source and load it by upsert.",
    ),
    r"numbers mixed|mixed (data )?types|TypeError|cast.invalid": Diagnosis(
        "data_quality",
        "mixed_types",
        "Clean the column, or coerce it to numbers so that unreadable values become null.",
    ),
    r"unreadable|(cannot|could not|unable to).parse|invalid (date|number|value)": Diagnosis(
        "data_quality",
        "unreadable_value",
        "Correct the value in the source or quarantine its row, then run the step again.",
    ),
    r"\block(ed)?\b|\bbusy\b|another writer": Diagnosis(
        "environment",
        "storage_locked",
        "Let the other run or tool release the zone, then run the step again.",
    ),
    r"no such (file|folder|directory|table)|(file|path).?not.?found": Diagnosis(
        "environment",
        "missing_input",
        "Check the configured folder and that every source file was delivered to it.",
    ),
    r"out.?of.?memory|no space left|disk full|executor.?lost|timed? ?out": Diagnosis(
        "environment",
        "out_of_resources",
        "Give the job more memory, disk or partitions, then run the step again.",
    ),
    r"(permission|access) denied|ModuleNotFound|connection (refused|reset)": Diagnosis(
        "environment",
        "setup",
        "Check the job's permissions, dependencies and connections.",
    ),
}

# A duplicate key after a lost watermark indicates reprocessed data, not a data quality issue.
_RELOAD_DIAGNOSIS = Diagnosis(
    "audit_state",
    "old_data_reloaded",
    "Set the step's watermark to the newest row that is already loaded, then run the step again.",
)
_DEFAULT_DIAGNOSIS = Diagnosis(
    "environment",
    "unrecognised",
    "Read the full message and the cluster's logs; run the step again if the fault was passing.",
)


def _first_line(message: Column) -> Column:
    return F.substring_index(message, "\n", 1)


def error_signature(message: Column) -> Column:
    """Return the message's first line with numbers masked, so recurring errors group together."""
    masked = F.trim(F.regexp_replace(_first_line(message), "[0-9]+", "#"))
    return F.coalesce(empty_to_null(masked), F.lit("(none)"))


def signatures(log: DataFrame) -> DataFrame:
    """Count failures by step and error signature, with the first and last occurrence of each."""
    recency_order = seconds_between("start_time", time_literal(INITIAL_WATERMARK))
    return (
        log.filter(is_failed())
        .groupBy(
            "process_name", error_signature(F.col("error_message")).alias("signature")
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.min_by("execution_id", F.struct(recency_order, "execution_id")).alias(
                "latest_execution_id"
            ),
        )
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Group each step's consecutive failures into outages, ending at the next success, if any.

    Uses gaps-and-islands grouping: an outage's failures and the success that ends it share the
    same count of prior successes.
    """
    finished_df = log.filter(is_successful() | is_failed()).select(
        "process_name", "status", *_START_ORDER_COLUMNS
    )
    prior_successes = running_sum(is_successful().cast("int"), WindowFrame.BEFORE)
    return (
        with_running_aggregates(
            finished_df, ["process_name"], _START_ORDER_COLUMNS, series=prior_successes
        )
        .groupBy("process_name", count_or_zero("series").alias("series"))
        .agg(
            F.min_by("execution_id", F.struct(*_START_ORDER_COLUMNS)).alias(
                "first_execution_id"
            ),
            F.min("start_time").alias("failed_at"),
            F.count_if(is_failed()).alias("failures"),
            F.max(F.when(is_successful(), F.col("start_time"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .withColumn(
            "outage_seconds",
            seconds_between("failed_at", "recovered_at").cast("double"),
        )
        .drop("series")
    )


def _diagnosis_to_struct(diagnosis: Diagnosis) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in diagnosis._asdict().items())
    )


def _match_known_error(text: Column) -> Column:
    matches = (
        F.when(text.rlike(f"(?i){pattern}"), _diagnosis_to_struct(diagnosis))
        for pattern, diagnosis in KNOWN_ERRORS.items()
    )
    return F.coalesce(*matches)


def diagnose_failures(log: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return each failed execution with its ``root_cause``, specific ``fault`` and ``usual_fix``.

    The root cause is ``schema``, ``data_quality``, ``environment`` or ``audit_state``. Patterns
    are matched against the first line of the error message, falling back to the full message.
    ``watermark_state`` describes the watermark of the step's previous success: ``saved``,
    ``never_saved`` or ``reset``. It is ``first_load`` if there is no previous success.
    """
    entries_df = log.select(
        "process_name", "status", "batch_id", "error_message", *_START_ORDER_COLUMNS
    )
    last_success = nearest_non_null(
        F.when(is_successful(), F.col("batch_id")), WindowFrame.BEFORE
    )
    history_df = with_running_aggregates(
        entries_df, ["process_name"], _START_ORDER_COLUMNS, last_success=last_success
    )
    resets_df = detect_watermark_resets(writes_df).withColumnRenamed(
        "batch_id", "last_success"
    )
    state_conditions = {
        "first_load": F.isnull("last_success"),
        "never_saved": F.isnull("was_reset"),
        "reset": F.col("was_reset"),
    }

    message = F.col("error_message")
    message_diagnosis = F.col("by_message")
    is_watermark_lost = F.col("watermark_state").isin("never_saved", "reset")
    is_duplicate = message_diagnosis["fault"] == "duplicate_key"
    reload_diagnosis = F.when(
        is_duplicate & is_watermark_lost, _diagnosis_to_struct(_RELOAD_DIAGNOSIS)
    )
    return (
        lookup_join(
            history_df.filter(is_failed()),
            resets_df,
            ["process_name", "last_success"],
            "left",
        )
        .withColumn(
            "watermark_state", first_matching_label(state_conditions, otherwise="saved")
        )
        .withColumn(
            "by_message",
            F.coalesce(*map(_match_known_error, (_first_line(message), message))),
        )
        .withColumn(
            "diagnosis",
            F.coalesce(
                reload_diagnosis,
                message_diagnosis,
                _diagnosis_to_struct(_DEFAULT_DIAGNOSIS),
            ),
        )
        .select(
            "execution_id",
            "batch_id",
            "process_name",
            "start_time",
            error_signature(message).alias("signature"),
            "watermark_state",
            "diagnosis.*",
        )
    )
