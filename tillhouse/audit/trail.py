"""Audit tables for the pipeline execution log and per-step watermarks."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.audit.sources import SourceWatermarkStore
from tillhouse.functions.money import count_or_zero
from tillhouse.functions.times import time_literal
from tillhouse.layout import (
    INITIAL_WATERMARK,
    EXTRACT,
    INTAKE,
    RAW_TABLES,
    STARTED,
    STEPS,
    SUCCESS,
    WATCH,
    Step,
)
from tillhouse.operators.dedup import first_per_key, last_per_key
from tillhouse.operators.frames import (
    create_df_from_values,
    create_empty_df,
    union_by_name,
)
from tillhouse.sources.feeds import schema_of
from tillhouse.sources.upkeep import tidy
from tillhouse.sources.warehouse import Warehouse

_STEP_NAMES = [step.name for step in STEPS]
_WATERMARK_COLUMNS = ("process_name", "last_processed_timestamp", "last_batch_id")


def apply_log_calls(log: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the log with START and END calls applied in ``call_no`` order.

    The first START for a new execution ID inserts an entry. The last END sets the outcome if the
    entry already existed at that point. Other calls have no effect, so no sequential replay is
    needed.
    """
    key_columns = ["execution_id"]
    starts_df = calls_df.filter(F.col("call_type") == "START").select(
        "execution_id",
        "batch_id",
        "process_name",
        "layer",
        F.lit(STARTED).alias("status"),
        F.col("called_at").alias("start_time"),
        F.col("call_no").alias("_since"),
    )
    entries_df = first_per_key(union_by_name([log, starts_df]), key_columns, ["_since"])
    ends_df = last_per_key(
        calls_df.filter(F.col("call_type") == "END"), key_columns, ["call_no"]
    )
    ends_df = ends_df.select(*key_columns, F.struct("*").alias("_end"))

    has_valid_end = F.coalesce(
        F.col("_end.call_no") > F.col("_since"), F.col("_end").isNotNull()
    )
    end_values = {
        "status": F.coalesce("_end.status", F.lit(SUCCESS)),
        "end_time": F.col("_end.called_at"),
        "rows_processed": count_or_zero("_end.rows_processed"),
        "error_message": F.col("_end.error_message"),
    }
    updates = {
        name: F.when(has_valid_end, value).otherwise(F.col(name))
        for name, value in end_values.items()
    }
    return (
        entries_df.join(ends_df, key_columns, "left")
        .withColumns(updates)
        .select(*log.columns)
    )


def get_current_watermarks(writes_df: DataFrame) -> DataFrame:
    """Return each process's latest watermark by ``write_no``, regardless of its timestamp."""
    return last_per_key(writes_df, ["process_name"], ["write_no"]).select(
        *_WATERMARK_COLUMNS
    )


def _watermark_schema() -> StructType:
    writes_schema = schema_of("watermark_writes")
    return StructType([writes_schema[name] for name in _WATERMARK_COLUMNS])


class AuditTrail:
    """Manage a warehouse's audit zone. Reads treat missing tables as empty and create nothing."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._log = warehouse.audit["pipeline_execution_log"]
        self._watermarks = warehouse.audit["pipeline_watermark"]

    def prepare(self) -> None:
        """Create the log and watermark tables if missing, and compact the log as needed."""
        self._log.create(schema_of("execution_log"))
        self._watermarks.create(_watermark_schema())
        tidy(self._log)

    def log(self) -> DataFrame:
        if not self._log.exists():
            return create_empty_df(self._spark, schema_of("execution_log"))
        return self._log.read()

    def record_run(self, batch_id: str, entries: Sequence[Mapping]) -> None:
        """Write a run's log entries, overwriting those previously recorded for the batch."""
        self._log.put_records(entries, label=batch_id)

    def import_entries(self, entries_df: DataFrame) -> None:
        """Append external log entries, skipping execution IDs already in the log."""
        self._log.append(entries_df.join(self.log(), "execution_id", "left_anti"))

    def apply_calls(self, calls_df: DataFrame) -> None:
        """Apply externally collected START and END calls to the stored log."""
        self._log.replace(apply_log_calls(self.log(), calls_df))

    def watermarks(self) -> DataFrame:
        if not self._watermarks.exists():
            return create_empty_df(self._spark, _watermark_schema())
        return self._watermarks.read()

    def resume_points(self) -> DataFrame:
        """Return the watermarks with ``resume_from``, including steps with no watermark yet."""
        steps_df = create_df_from_values(self._spark, "process_name", _STEP_NAMES)
        resume_from = F.coalesce(
            "last_processed_timestamp", time_literal(INITIAL_WATERMARK)
        )
        processes_df = self.watermarks().join(steps_df, "process_name", "full")
        return processes_df.withColumn("resume_from", resume_from)

    def has_watermarks(self) -> bool:
        return bool(self._watermarks.parts)

    def watermark(self, step: Step) -> datetime:
        """Return a step's watermark, or ``INITIAL_WATERMARK`` if no table, row or value exists."""
        rows = self.watermarks().filter(F.col("process_name") == step.name).collect()
        return (rows and rows[0].last_processed_timestamp) or INITIAL_WATERMARK

    def set_watermark(
        self, step: Step, timestamp: datetime | None, batch_id: str | None = None
    ) -> None:
        """Overwrite a step's watermark. Omitting ``batch_id`` marks it as a manual override.

        Rewinding the watermark makes the step reprocess the rows after it, replacing the stored
        ones. A manual override of the extract step also sets every stored source's watermark.
        """
        if step == EXTRACT and batch_id is None:
            existing_tables = (
                name for name in RAW_TABLES if self._warehouse.raw[name].exists()
            )
            SourceWatermarkStore(self._warehouse).save(
                dict.fromkeys(existing_tables, timestamp), by_hand=True
            )
        record = dict(zip(_WATERMARK_COLUMNS, (step.name, timestamp, batch_id)))
        self._watermarks.put_records([record], step.name, pinned=True)

    def import_watermarks(self, writes_df: DataFrame) -> None:
        """Replace all watermarks with the latest write for each process."""
        is_step = F.col("process_name").isin(*_STEP_NAMES, INTAKE.name, WATCH.name)
        current_df = get_current_watermarks(writes_df)
        self._watermarks.replace(current_df.filter(~is_step))
        # There are only a few steps. Each gets its own file, replaced on its next successful run.
        for row in current_df.filter(is_step).collect():
            self._watermarks.put_records([row.asDict()], row.process_name, pinned=True)
