"""Per-source extraction watermarks, derived from the arrival times of each table's stored rows.

Watermarks do not use wall-clock time, so a lagging source clock or a slow writer loses no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_now
from tillhouse.layout import INITIAL_WATERMARK, TEXT, TIMESTAMP
from tillhouse.operators.frames import as_schema, create_empty_df
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

SOURCE_WATERMARK = "source_watermark"

_COLUMNS = {
    "table_name": TEXT,
    "watermark": TIMESTAMP,
    "by_hand": "boolean",
    "saved_at": TIMESTAMP,
}


class SourceWatermark(NamedTuple):
    """Extraction watermark for one source table.

    A manual override (``by_hand``) may not match the raw table, so the next extraction replaces
    the rows after the watermark.
    """

    watermark: datetime = INITIAL_WATERMARK
    by_hand: bool = False
    saved_at: datetime = INITIAL_WATERMARK


def newest_arrival(
    table: Table, written_after: datetime = INITIAL_WATERMARK
) -> datetime:
    """Return the maximum ``arrived_at`` among rows written after ``written_after``.

    Falls back to ``INITIAL_WATERMARK`` if there is none.
    """
    if not table.changed_since(written_after) or "arrived_at" not in table.schema.names:
        return INITIAL_WATERMARK
    return (
        table.read_since(written_after).agg(F.max("arrived_at")).first()[0]
        or INITIAL_WATERMARK
    )


class SourceWatermarkStore:
    """Manage the ``source_watermark`` audit table: one row per raw table loaded from a feed."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.audit[SOURCE_WATERMARK]
        rows = self._table.read().collect() if self._table.exists() else []
        self.marks = {name: SourceWatermark(*values) for name, *values in rows}

    def read(self) -> DataFrame:
        if not self._table.exists():
            return create_empty_df(self._warehouse.spark, as_schema(_COLUMNS))
        return self._table.read()

    def resume_point(self, table_name: str) -> SourceWatermark:
        """Return the saved watermark, advanced to cover rows written since it was saved.

        Such rows come from an interrupted run or a full load. Manual overrides are not advanced.
        """
        state = self.marks.get(table_name, SourceWatermark())
        if state.by_hand:
            return state
        latest_arrival = newest_arrival(self._warehouse.raw[table_name], state.saved_at)
        return state._replace(watermark=max(state.watermark, latest_arrival))

    def save(
        self, watermarks: Mapping[str, datetime | None], by_hand: bool = False
    ) -> None:
        """Update the given watermarks atomically."""
        for name, watermark in watermarks.items():
            self.marks[name] = SourceWatermark(
                watermark or INITIAL_WATERMARK, by_hand, utc_now()
            )
        self._store()

    def forget(self, table_names: Iterable[str]) -> None:
        """Delete the watermarks of fully reloaded raw tables so they resume from their new data."""
        if tracked_names := self.marks.keys() & set(table_names):
            self.marks = {
                name: state
                for name, state in self.marks.items()
                if name not in tracked_names
            }
            self._store()

    def _store(self) -> None:
        self._table.create(as_schema(_COLUMNS))
        records = [
            {"table_name": name, **state._asdict()}
            for name, state in self.marks.items()
        ]
        self._table.put_records(records, label=SOURCE_WATERMARK, pinned=True)
