"""Audit logging and watermark tracking for a single load run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.trail import AuditTrail
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.layout import FAILED, STARTED, SUCCESS, Step
from tillhouse.plans.lineage import BatchStamp, new_id
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StepRun:
    """State of a running step. On success, ``rows`` is logged and ``watermark`` is saved."""

    def __init__(self, run: LoadRun, step: Step):
        self._run = run
        self._step = step
        self.stamp = BatchStamp(run.batch_id)
        self.watermark = self.stamp.at
        self.rows = 0

    @cached_property
    def since(self) -> datetime:
        """The watermark saved by the step's last successful run."""
        return self._run.audit.watermark(self._step)

    @property
    def label(self) -> str:
        """The idempotency label for this step's appends.

        A retry starts from the same watermark and so gets the same label. Its rows then replace
        those from the interrupted attempt, which prevents duplicates in tables without a key.
        """
        return f"{self._step.name} after {self.since.isoformat()}"

    def unprocessed(self, table: Table, timestamp_column: str) -> DataFrame:
        """Return the rows whose ``timestamp_column`` is after this step's saved watermark."""
        return table.read_since(self.since).filter(
            F.col(timestamp_column) > time_literal(self.since)
        )

    def store(
        self,
        writes: Iterable[Callable[[], int]],
        uncounted: Iterable[Callable[[], int]] = (),
    ) -> None:
        """Run independent table writes concurrently, counting only the rows from ``writes``."""
        writes = list(writes)
        counts = run_concurrently(self._run.warehouse.spark, [*writes, *uncounted])
        self.rows += sum(counts[: len(writes)])


class LoadRun:
    """Tracks the steps run under one batch id and any source files they skipped."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.batch_id = new_id()
        self.skipped_files: list[str] = []
        self.audit = AuditTrail(warehouse)
        self.audit.prepare()
        self._entries: list[dict] = []

    def log(self) -> DataFrame:
        """Return this run's entries from the audit log."""
        return self.audit.log().filter(F.col("batch_id") == self.batch_id)

    def skip(self, file_name: str) -> None:
        logger.warning("skipping %s: no such file", file_name)
        self.skipped_files.append(file_name)

    @contextmanager
    def step(self, step: Step, watermark_of: Step | None = None) -> Iterator[StepRun]:
        """Log a step's start and outcome, and update its watermark only on success.

        Spark evaluates lazily, so the step's writes must happen inside the block. Exceptions are
        logged and re-raised. A killed step keeps the status STARTED.
        """
        watermark_of = watermark_of or step
        step_run = StepRun(self, watermark_of)
        entry = {
            "execution_id": new_id(),
            "batch_id": self.batch_id,
            "process_name": step.name,
        }
        self._entries.append(entry)
        self._record(
            entry, layer=step.layer, status=STARTED, start_time=step_run.stamp.at
        )
        try:
            with scratch_scope():
                yield step_run
            self.audit.set_watermark(watermark_of, step_run.watermark, self.batch_id)
        except Exception as error:
            message = str(error).strip() or type(error).__name__
            self._record(
                entry,
                status=FAILED,
                end_time=utc_now(),
                rows_processed=0,
                error_message=message,
            )
            raise
        self._record(
            entry, status=SUCCESS, end_time=utc_now(), rows_processed=step_run.rows
        )

    def _record(self, entry: dict, **changes) -> None:
        entry.update(changes)
        self.audit.record_run(self.batch_id, self._entries)
        logger.info(
            "%s %s in batch %s", entry["process_name"], entry["status"], self.batch_id
        )
