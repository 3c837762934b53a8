"""Audit jobs over the log, logging calls and watermark writes in a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import failures, overlaps, runs, watermarks
from tillhouse.audit.trail import AuditTrail
from tillhouse.functions.money import count_or_zero
from tillhouse.sources.feeds import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse


def apply_log_calls(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the stored log: START calls insert entries and END calls set their outcome."""
    audit = AuditTrail(Warehouse.open(spark, root))
    audit.prepare()
    audit.import_entries(read_table(spark, folder, "execution_log"))
    audit.apply_calls(read_table(spark, folder, "log_calls"))
    return audit.log()


def watermark_state(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store each step's current watermark and return its resume point and write count."""
    audit = AuditTrail(Warehouse.open(spark, root))
    writes_df = read_table(spark, folder, "watermark_writes")
    audit.import_watermarks(writes_df)
    return (
        audit.resume_points()
        .join(writes_df.groupBy("process_name").count(), "process_name", "left")
        .withColumn("write_count", count_or_zero("count"))
        .drop("count")
    )


def recent_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recently started steps and their status."""
    return runs.get_latest_entries(read_table(spark, folder, "execution_log"))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each run and identify the step to resume from."""
    return runs.outcomes(read_table(spark, folder, "execution_log"))


def step_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly failure counts, duration and throughput for each step."""
    return runs.monthly_performance(read_table(spark, folder, "execution_log"))


def row_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag successful executions with unusually high or low row counts versus the previous ten."""
    return runs.detect_volume_anomalies(read_table(spark, folder, "execution_log"))


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group failures by error signature to identify recurring errors."""
    return failures.signatures(read_table(spark, folder, "execution_log"))


def failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """List each outage of a step, from its first failure to the next success."""
    return failures.find_outages(read_table(spark, folder, "execution_log"))


def diagnose_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report the root cause and suggested fix for each failed step."""
    return failures.diagnose_failures(
        *read_tables(spark, folder, "execution_log", "watermark_writes")
    )


def overlapping_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Find steps that started while another run was writing to the same layer."""
    return overlaps.find_blocked_starts(read_table(spark, folder, "execution_log"))


def missed_watermark_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful executions that saved no watermark, causing data to be reprocessed."""
    log, writes_df = read_tables(spark, folder, "execution_log", "watermark_writes")
    return watermarks.find_missed_watermark_updates(log, writes_df)
