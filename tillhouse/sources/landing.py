"""Read landing zone CSV files, each of which has its own header and may contain malformed lines.

Landing folders can be nested arbitrarily. A file's name, arrival time and ID default to its base
name, modification time and path hash. Partition folders named ``file_name=``, ``arrived_at=`` or
``file_id=`` override these defaults. Files that share an ID are parts of a single delivery,
ordered by path. Each part must start with the header, and all parts must arrive together.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.columns import ColumnOrName, first_matching_label
from tillhouse.functions.csv_fields import (
    column_name,
    parse_header,
    missing_to_null,
    split_fields,
    unquoted,
)
from tillhouse.functions.money import count_or_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import to_utc_ntz
from tillhouse.layout import COUNT, TIMESTAMP
from tillhouse.operators.frames import with_column_computed_once
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import read_tables
from tillhouse.sources.scratch import materialize


def _url_decode(text: ColumnOrName) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _extract_partition_value(path: Column, name: str) -> Column:
    """Extract a ``name=value`` partition value, decoding both the URI and folder name escaping."""
    path_suffix = empty_to_null(F.split_part(path, F.lit(f"/{name}="), F.lit(2)))
    return _url_decode(_url_decode(F.substring_index(path_suffix, "/", 1)))


def _derive_file_id(path: Column) -> Column:
    return F.coalesce(
        _extract_partition_value(path, "file_id").try_cast(COUNT), F.xxhash64(path)
    )


def _derive_arrival_time(path: Column, modified_at: Column) -> Column:
    return F.coalesce(
        _extract_partition_value(path, "arrived_at").try_cast(TIMESTAMP),
        to_utc_ntz(modified_at),
    )


def filter_unprocessed(df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows whose ``path`` does not map to a ``file_id`` in ``processed_df``."""
    return df.join(
        processed_df.select("file_id"),
        _derive_file_id(F.col("path")) == F.col("file_id"),
        "anti",
    )


def read_landing_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read all lines under ``folder``, along with their file metadata."""
    path = F.col("_metadata.file_path")
    base_name = _url_decode("_metadata.file_name")
    return reader.text(folder, recursiveFileLookup=True).select(
        F.col("value").alias("line_text"),
        path.alias("path"),
        F.coalesce(_extract_partition_value(path, "file_name"), base_name).alias(
            "file_name"
        ),
        "_metadata.file_modification_time",
        "_metadata.file_block_start",
    )


def get_earliest_unprocessed_time(
    spark: SparkSession, folder: str, processed_df: DataFrame
) -> Column | None:
    """Return the oldest unprocessed file's modification time, or None, without opening any files."""
    files_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"), "_metadata.file_modification_time"
    )
    earliest_micros = (
        filter_unprocessed(files_df, processed_df)
        .agg(F.unix_micros(F.min("file_modification_time")))
        .first()[0]
    )
    return (
        None if earliest_micros is None else F.timestamp_micros(F.lit(earliest_micros))
    )


def field(name: Column | str) -> Column:
    """Extract a field by name from :meth:`DeliveredFiles.records`.

    The result is null if the value is missing or the file has no such column.
    """
    position = F.array_position("columns", name).cast("int")
    return field_at(position - 1)


def field_at(index: Column) -> Column:
    """Extract a field by zero-based index from :meth:`DeliveredFiles.records`."""
    return missing_to_null(unquoted(F.get("fields", index)))


class Rename(NamedTuple):
    """A rule that renames column ``old`` to ``new``, optionally scoped by file name or file ID.

    The rule is skipped for files that already have a column named ``new``.
    """

    old: str
    new: str
    file_name: str | None = None
    file_id: int | None = None


def _apply_renames(columns: Column, renames: Sequence[Rename]) -> Column:
    def apply_rule(names: Column, rule: Column) -> Column:
        scope_conditions = (
            F.coalesce(rule[key], key) == F.col(key) for key in ("file_name", "file_id")
        )
        applies = reduce(and_, scope_conditions, ~F.array_contains(names, rule.new))
        old_name = F.lower(F.trim(rule.old))
        return F.transform(
            names,
            lambda name: F.when(applies & (name == old_name), rule.new).otherwise(name),
        )

    rules_json = F.lit(json.dumps([rename._asdict() for rename in renames]))
    rules_schema = (
        "array<struct<old: string, new: string, file_name: string, file_id: bigint>>"
    )
    return (
        F.aggregate(F.from_json(rules_json, rules_schema), columns, apply_rule)
        if renames
        else columns
    )


@dataclass(frozen=True)
class DeliveredFiles:
    """Delivered files, represented as one DataFrame of file metadata and one of raw lines.

    ``files`` has ``file_id``, ``file_name``, ``arrived_at`` and ``header_line``. ``lines`` has
    ``file_id``, ``line_text`` and ``row_no``, which orders the lines within a file.
    """

    files: DataFrame
    lines: DataFrame
    renames: Sequence[Rename] = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> DeliveredFiles:
        return cls(*read_tables(spark, folder, "landing_files", "landing_lines"))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *file_names: str
    ) -> DeliveredFiles:
        """Read the files in a landing folder, optionally filtered to ``file_names``."""
        text_df = read_landing_lines(spark.read, folder)
        if file_names:
            text_df = text_df.filter(F.col("file_name").isin(*file_names))
        return cls.from_text(text_df)

    @classmethod
    def from_text(cls, text_df: DataFrame) -> DeliveredFiles:
        """Number the lines from :func:`read_landing_lines` per file and separate out the headers.

        Large files are read as parallel blocks, and only one summary row per block is sorted.
        Lines retain ``file_name`` so that reading one source can skip data from the others.
        """
        staged_df = materialize(
            text_df.withColumn("_line", F.monotonically_increasing_id())
        )
        block_keys = ["path", "file_block_start"]
        preceding_window = (
            Window.partitionBy("file_id")
            .orderBy(*block_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        blocks_df = materialize(
            staged_df.groupBy(*block_keys, "file_name", "file_modification_time")
            .agg(
                F.min("_line").alias("_first"),
                F.count("*").alias("_count"),
                F.min_by("line_text", "_line").alias("header_line"),
            )
            .withColumn("file_id", _derive_file_id(F.col("path")))
            .withColumn(
                "_before", count_or_zero(F.sum("_count").over(preceding_window))
            )
        )
        arrived_at = _derive_arrival_time(
            F.col("path"), F.col("file_modification_time")
        )
        files_df = blocks_df.filter(F.col("_before") == 0).select(
            "file_id",
            "file_name",
            arrived_at.alias("arrived_at"),
            "header_line",
            "path",
        )
        line_offset = F.col("_line") - F.col("_first")
        lines_df = (
            staged_df.join(
                blocks_df.select(*block_keys, "file_id", "_first", "_before"),
                block_keys,
            )
            .filter((F.col("file_block_start") > 0) | (line_offset > 0))
            .withColumn("row_no", F.col("_before") + line_offset + 1)
        )
        return cls(
            files_df, lines_df.select("row_no", "file_id", "file_name", "line_text")
        )

    def named(self, *file_names: str) -> DeliveredFiles:
        return replace(
            self, files=self.files.filter(F.col("file_name").isin(*file_names))
        )

    def headers(self) -> DataFrame:
        """Return ``files`` with a ``columns`` array of normalized header names, after renames."""
        columns = F.transform(parse_header(F.col("header_line")), column_name)
        return self.files.withColumn("columns", _apply_renames(columns, self.renames))

    def columns_by_name(self) -> dict[str, list[str]]:
        """Map each file name to the union of the columns in its headers, in header order."""
        positions_df = (
            self.headers()
            .select("file_name", F.posexplode_outer("columns").alias("place", "name"))
            .groupBy("file_name", "name")
            .agg(count_or_zero(F.min("place")).alias("place"))
        )
        columns_by_file: dict[str, list[str]] = {}
        for row in sorted(
            positions_df.collect(), key=lambda row: (row.place, row.name or "")
        ):
            columns_by_file.setdefault(row.file_name, []).extend(
                [] if row.name is None else [row.name]
            )
        return columns_by_file

    def checked_lines(self) -> DataFrame:
        """Return lines with file metadata, parsed ``fields`` and a rejection ``reason`` if malformed."""
        join_keys = [
            name for name in ("file_id", "file_name") if name in self.lines.columns
        ]
        line = F.col("line_text")
        rejection_reason = first_matching_label(
            {
                "repeated_header": line == F.col("header_line"),
                "bad_quoting": F.col("fields").isNull(),
                "too_many_fields": F.size("fields") > F.size("columns"),
            }
        )
        joined_df = lookup_join(self.lines, self.headers(), join_keys)
        parsed_df = with_column_computed_once(joined_df, "fields", split_fields(line))
        return parsed_df.withColumn("reason", F.when(line != "", rejection_reason))

    def records(self) -> DataFrame:
        """Return the valid records. Use :func:`field` to extract their values."""
        return filter_valid_records(self.checked_lines())


def filter_valid_records(checked_lines_df: DataFrame) -> DataFrame:
    """Return the checked lines that are neither empty nor rejected."""
    return checked_lines_df.filter(
        (F.col("line_text") != "") & F.col("reason").isNull()
    )
