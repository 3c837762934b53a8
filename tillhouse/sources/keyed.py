"""Merge-on-read keyed tables, whose write cost scales with the change rather than the table.

A day of customer updates affects orders in nearly every file of a large table, so copy-on-write
would rewrite the whole table. Instead, new rows for the changed keys are appended to a small
revisions table, and readers exclude superseded rows with a single anti join. Compaction merges
the revisions into the base table.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import is_broadcastable
from tillhouse.sources.location import Location
from tillhouse.sources.table import Part, Table

# Revision number, and flags marking an entry as data, a tombstone for its key's earlier rows, or both.
REVISION = "_revision"
IS_ROW = "_is_row"
SUPERSEDES = "_supersedes"

# Bits per Spark bitmap, and the row limit for broadcasting one bit per row (128 MB).
_ROWS_PER_BLOCK = 32_768
_MAX_BITMAP_ROWS = 2**30


def _with_revision_flags(df: DataFrame, is_row: bool, supersedes: bool) -> DataFrame:
    return df.withColumns({IS_ROW: F.lit(is_row), SUPERSEDES: F.lit(supersedes)})


def _with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's physical position: a file block ID and the offset within that block."""
    row_index = F.col("_metadata.row_index")
    block_id = F.xxhash64("_metadata.file_path", F.floor(row_index / _ROWS_PER_BLOCK))
    return scan_df.withColumns(
        {"_block": block_id, "_place": (row_index % _ROWS_PER_BLOCK).cast("int")}
    )


def _is_bit_set(bitmap_col: str, offset_col: str) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(offset_col, 3) + 1, 1)), 16, 10
    )
    return F.getbit(byte.cast("int"), F.col(offset_col) % 8).eqNullSafe(1)


class KeyedTable(Table):
    """A table that supports replacing all rows for a key. Null-key rows are never replaced.

    Appended rows must not use a key that appears in any revision.
    """

    def __init__(self, location: Location, key: str):
        super().__init__(location)
        self.key = key
        self.revisions = Table(location / "_revisions")

    @property
    def parts(self) -> list[Part]:
        return super().parts + self.pending_parts()

    def pending_parts(self) -> list[Part]:
        """Return the active revision parts, excluding any that predate the last table overwrite."""
        replaced_at = self._replaced_at()
        return [
            part for part in self.revisions.parts if part.is_newer_than(replaced_at)
        ]

    def read_since(self, since: datetime) -> DataFrame:
        df = super().read_since(since)
        since = max(since, self._replaced_at())
        if not self.revisions.changed_since(since):
            return df
        revisions_df = self.revisions.read_since(since)
        latest_df, is_superseded = self._superseding(revisions_df)
        df = union_by_name(
            [df.withColumn(REVISION, F.lit(0)), revisions_df.filter(IS_ROW)]
        )
        if is_broadcastable(latest_df):
            current_df = df.join(latest_df, is_superseded, "left_anti")
        else:
            # These rows cannot be superseded. Bypassing the join also avoids skew from null keys.
            skip_join = F.isnull(self.key) | (
                F.col(REVISION) == self.revisions.version().number
            )
            filtered_df = df.filter(~skip_join).join(
                latest_df, is_superseded, "left_anti"
            )
            current_df = union_by_name([filtered_df, df.filter(skip_join)])
        return current_df.drop(REVISION, IS_ROW, SUPERSEDES)

    def revise(self, keys: DataFrame, df: DataFrame, label: str | None = None) -> int:
        """Replace all rows matching ``keys`` with ``df`` and return the number of rows written.

        Keys with no replacement rows are deleted. Repeating a revision for the same keys is
        idempotent. Rows with other keys are inserted; as with an append, retrying those inserts
        safely requires a ``label``.
        """
        if not self.parts and label is None:
            return self.append(df.sortWithinPartitions(self.key))
        self.create(df.schema)
        inserts_df = _with_revision_flags(df, True, False)
        deletes_df = _with_revision_flags(keys.select(self.key), False, True)
        return self._add_revision(union_by_name([inserts_df, deletes_df]), label)

    def upsert(self, df: DataFrame) -> int:
        """Insert the rows of ``df``, replacing any existing rows with the same keys."""
        if not self.parts:
            return self.revise(df, df)
        return self._add_revision(_with_revision_flags(df, True, True))

    def discard(self, label: str) -> None:
        self.revisions.discard(label)
        super().discard(label)

    def replace_where(self, condition: Column, df: DataFrame | None = None) -> None:
        self.fold()
        super().replace_where(condition, df)

    def compact(self, parts: Collection[Part] | None = None) -> None:
        if parts is None:
            self.fold()
        else:
            self.revisions.compact(parts)
        super().compact(parts)

    def fold(self) -> None:
        """Rewrite the base table with its pending revisions applied.

        A failure before the revisions are cleared is safe because reapplying them is idempotent.
        """
        if self.pending_parts():
            merged_df = self._folded()
            last_written_at = max(part.written_at for part in self.parts)
            base_version = self._widened_by(merged_df)
            self._exchange(
                base_version,
                base_version.parts,
                self._write(merged_df)._replace(written_at=last_written_at),
            )
            self.revisions.clear()

    def superseded_paths(self) -> list[str]:
        return super().superseded_paths() + self.revisions.superseded_paths()

    def _superseding(self, revisions_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the latest revision per revised key and a join condition matching superseded rows."""
        grouped_by_key = revisions_df.filter(SUPERSEDES).groupBy(
            F.col(self.key).alias("_key")
        )
        is_superseded = (F.col(self.key) == F.col("_key")) & (
            F.col(REVISION) < F.col("_latest")
        )
        return grouped_by_key.agg(F.max(REVISION).alias("_latest")), is_superseded

    def _folded(self) -> DataFrame:
        """Return the current rows, in key order or storage order to support data skipping.

        If there are too many revised keys to broadcast, only keys and row positions are shuffled.
        Superseded rows are then filtered out during the scan using deletion vectors (bitmaps).
        """
        revisions_df = self.revisions.read_since(self._replaced_at())
        latest_df, is_superseded = self._superseding(revisions_df)
        if (
            is_broadcastable(latest_df)
            or sum(part.rows for part in self.parts) > _MAX_BITMAP_ROWS
        ):
            return self.read().sortWithinPartitions(self.key)
        base_df = super().read_since(datetime.min)
        base_df = _with_row_positions(base_df) if super().parts else base_df
        df = union_by_name(
            [
                base_df.withColumn(REVISION, F.lit(0)),
                _with_row_positions(revisions_df).filter(IS_ROW),
            ]
        )
        deletion_vectors_df = (
            df.filter(F.col(REVISION) < self.revisions.version().number)
            .join(latest_df, is_superseded, "left_semi")
            .repartition("_block")
            .groupBy("_block")
            .agg(F.bitmap_construct_agg("_place").alias("_outdated"))
        )
        return (
            df.join(F.broadcast(deletion_vectors_df), "_block", "left")
            .filter(~_is_bit_set("_outdated", "_place"))
            .drop("_block", "_place", "_outdated", REVISION, IS_ROW, SUPERSEDES)
        )

    def _add_revision(self, changes_df: DataFrame, label: str | None = None) -> int:
        if self.revisions.schema.names and not self.pending_parts():
            self.revisions.clear()
        revision_number = self.revisions.version().number + 1
        observation = Observation()
        changes_df = changes_df.observe(
            observation, F.count(F.when(F.col(IS_ROW), 1)).alias("n")
        )
        rows_written = self.revisions.append(
            changes_df.withColumn(REVISION, F.lit(revision_number)), label
        )
        return observation.get["n"] if rows_written else 0

    def _replaced_at(self) -> datetime:
        return datetime.fromisoformat(self.version().replaced_at)
