"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses the
existing data. Each write therefore goes to a new folder and is then committed by adding a small
version file, a manifest of the folders that make up the table::

    <table>/_versions/0000000007.json
    <table>/rows-<id>/part-*.parquet

A table supports one writer at a time. Files are never deleted.
"""

from __future__ import annotations

import io
import json
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.times import utc_now
from tillhouse.operators.frames import create_empty_df, union_by_name, merge_schemas
from tillhouse.sources.location import Location, NumberedFiles


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist."""


class Part(NamedTuple):
    """The data folder of one write. Compaction skips ``pinned`` parts to preserve their labels."""

    folder: str
    written_at: str
    rows: int
    label: str | None = None
    pinned: bool = False

    def is_newer_than(self, timestamp: datetime) -> bool:
        return datetime.fromisoformat(self.written_at) > timestamp


class TableVersion(NamedTuple):
    """A table snapshot, with timestamps of the last full overwrite and the last row deletion."""

    number: int = 0
    schema: StructType = StructType()
    parts: Sequence[Part] = ()
    replaced_at: str = datetime.min.isoformat()
    shrunk_at: str = datetime.min.isoformat()


class Table:
    """A Parquet table with atomic writes. Appends and full overwrites return their row count."""

    def __init__(self, location: Location):
        self.location = location
        self._versions = NumberedFiles(location / "_versions", ".json")

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def version(self) -> TableVersion:
        if not (number := self._versions.last_number()):
            return TableVersion()
        manifest = json.loads(self._versions.read(number))
        parts = [Part(**part) for part in manifest.pop("parts")]
        return TableVersion(
            number, StructType.fromJson(manifest.pop("schema")), parts, **manifest
        )

    @property
    def schema(self) -> StructType:
        return self.version().schema

    @property
    def parts(self) -> list[Part]:
        """The non-empty parts of the current version. An empty or missing table has none."""
        return list(self.version().parts)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self.read_since(datetime.min)

    def read_since(self, since: datetime) -> DataFrame:
        """Read the rows written or rewritten after ``since``, without opening older files."""
        if not (version := self.version()).number:
            raise MissingTableError(f"no such table: {self.location.uri}")
        return self._scan(
            version.schema, [p for p in version.parts if p.is_newer_than(since)]
        )

    def appends_since(self, since: datetime) -> list[DataFrame]:
        """Return one DataFrame per write after ``since``. Only for tables without revisions."""
        version = self.version()
        return [
            self._scan(version.schema, [p])
            for p in version.parts
            if p.is_newer_than(since)
        ]

    def changed_since(self, since: datetime) -> bool:
        return any(part.is_newer_than(since) for part in self.parts)

    def lost_rows_since(self, since: datetime) -> bool:
        """Return whether the table was fully or partially overwritten after ``since``.

        :meth:`read_since` cannot detect deleted rows.
        """
        return datetime.fromisoformat(self.version().shrunk_at) > since

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(TableVersion(schema=schema))

    def clear(self) -> None:
        """Remove all rows and columns."""
        self._publish(TableVersion(self.version().number))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema."""
        base, part = self.version(), self._write(rows)
        self._publish(
            TableVersion(base.number, rows.schema, [part], *[part.written_at] * 2)
        )
        return part.rows

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append rows, adding new columns to the schema and creating the table if needed.

        An append replaces any earlier one with the same ``label``, which makes retried loads and
        replayed micro-batches idempotent.
        """
        base = self._widened_by(rows)
        return self._exchange(
            base, self._labelled(base, label), self._write(rows, label)
        )

    def replace_where(self, condition: Column, rows: DataFrame | None = None) -> None:
        """Delete rows matching ``condition`` and insert ``rows``, rewriting only affected parts."""
        base = self.version() if rows is None else self._widened_by(rows)
        folder_col = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        matched_df = self._scan(base.schema, base.parts).where(condition)
        matched_folders = (
            matched_df.select(folder_col).distinct().collect() if base.parts else []
        )
        if old_parts := [
            part for part in base.parts if (part.folder,) in matched_folders
        ]:
            base = base._replace(shrunk_at=utc_now().isoformat())
        retained_df = self._scan(base.schema, old_parts).where(
            ~condition.eqNullSafe(True)
        )
        if old_parts or rows is not None:
            self._exchange(
                base,
                old_parts,
                self._write(
                    retained_df if rows is None else union_by_name([retained_df, rows])
                ),
            )

    def discard(self, label: str) -> None:
        """Roll back any append made with ``label``."""
        base = self.version()
        if old_parts := self._labelled(base, label):
            self._publish(
                base._replace(
                    parts=[part for part in base.parts if part not in old_parts]
                )
            )

    def put_records(
        self, records: Sequence[Mapping], label: str, pinned: bool = False
    ) -> None:
        """Like :meth:`append`, but for writing a few metadata records to an existing table.

        Runs on the driver without a Spark job, so failures can be logged even with no executors.
        """
        base, buffer = self.version(), io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(base.schema)), buffer
        )
        new_part = Part(
            f"rows-{uuid4().hex}", utc_now().isoformat(), len(records), label, pinned
        )
        (self.location / new_part.folder).add_file("records.parquet", buffer.getvalue())
        self._exchange(base, self._labelled(base, label), new_part)

    def compact(self, subset: Collection[Part] | None = None) -> None:
        """Compact parts into fewer files.

        The result keeps their latest write time, so incremental readers do not treat it as new.
        The last labelled part is skipped because a retry may still replace it.
        """
        base = self.version()
        labelled = [part for part in base.parts if part.label and not part.pinned]
        eligible = [
            part for part in base.parts if not part.pinned and part not in labelled[-1:]
        ]
        if (
            len(
                old_parts := [
                    part for part in eligible if subset is None or part in subset
                ]
            )
            > 1
        ):
            new_part = self._write(self._scan(base.schema, old_parts).hint("rebalance"))
            last_written_at = max(part.written_at for part in old_parts)
            self._exchange(
                base, old_parts, new_part._replace(written_at=last_written_at)
            )

    def superseded_paths(self) -> list[str]:
        """List paths the current version does not reference, for a retention policy to expire."""
        in_use = {part.folder for part in self.version().parts}
        folders = (name for name in self.location.names() if name.startswith("rows-"))
        unused = [(self.location / name).uri for name in folders if name not in in_use]
        return self._versions.earlier_paths() + unused

    @staticmethod
    def _labelled(version: TableVersion, label: str | None) -> list[Part]:
        return [part for part in version.parts if label and part.label == label]

    def _widened_by(self, rows: DataFrame) -> TableVersion:
        base = self.version()
        return base._replace(schema=merge_schemas(base.schema, rows.schema))

    def _scan(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        spark = self.location.spark
        paths = [(self.location / part.folder).uri for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _write(self, rows: DataFrame, label: str | None = None) -> Part:
        folder = f"rows-{uuid4().hex}"
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("n"))
        rows.write.parquet((self.location / folder).uri, compression="zstd")
        return Part(folder, utc_now().isoformat(), observation.get["n"], label)

    def _exchange(
        self, base: TableVersion, old_parts: Collection[Part], new_part: Part
    ) -> int:
        self._publish(
            base._replace(
                parts=[*(p for p in base.parts if p not in old_parts), new_part]
            )
        )
        return new_part.rows

    def _publish(self, version: TableVersion) -> None:
        """Commit ``version`` under the next version number, ``version.number + 1``."""
        parts = [part._asdict() for part in version.parts if part.rows]
        manifest = version._asdict() | {
            "schema": version.schema.jsonValue(),
            "parts": parts,
        }
        self._versions.add(manifest.pop("number") + 1, json.dumps(manifest).encode())
