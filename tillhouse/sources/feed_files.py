"""File pruning for incremental reads of a growing source table.

Spark does not push TIMESTAMP_NTZ filters down to Parquet, so every incremental load would scan the
full history. Instead, each file's latest arrival time is recorded once. This statistic is
independent of load state, so it remains valid when a load fails or a watermark is rewound.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import time_literal
from tillhouse.layout import COUNT, TEXT, TIMESTAMP
from tillhouse.operators.frames import as_schema
from tillhouse.sources.feeds import TableFeed
from tillhouse.sources.location import Location
from tillhouse.sources.upkeep import tidy
from tillhouse.sources.warehouse import Warehouse

# A file overwritten at the same path is treated as a new file.
_FILE_SCHEMA = {"path": TEXT, "bytes": COUNT, "modified_ms": COUNT}
_FILE_STATS_SCHEMA = _FILE_SCHEMA | {"newest_arrival": TIMESTAMP}


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("bytes"),
        F.unix_millis("_metadata.file_modification_time").alias("modified_ms"),
    ]


def _filter_since_oldest_file(files_df: DataFrame, df: DataFrame) -> DataFrame:
    """Keep rows from files modified at or after the oldest file in ``files_df``.

    Spark prunes the other files from its listing.
    """
    min_modified_ms = files_df.agg(F.min("modified_ms")).first()[0]
    if min_modified_ms is None:
        return df.filter(F.lit(False))
    modified_at = F.col("_metadata.file_modification_time")
    return df.filter(modified_at >= F.timestamp_millis(F.lit(min_modified_ms)))


def prune_old_files(
    warehouse: Warehouse, feed: TableFeed, since: datetime
) -> DataFrame:
    """Read the feed with file pruning, returning a superset of the rows that arrived after ``since``."""
    if not Location(feed.spark, feed.path).is_folder():
        return feed()
    # List files before opening the table, so a listed file with no rows is known to be empty.
    files_df = (
        feed.spark.read.format("binaryFile")
        .load(feed.path)
        .select(_file_metadata_columns())
    )
    feed_df = feed()
    stats_table = warehouse.state[f"{feed.name}_files"]
    stats_table.create(as_schema(_FILE_STATS_SCHEMA))

    new_files_df = files_df.join(stats_table.read(), [*_FILE_SCHEMA], "left_anti")
    if not new_files_df.isEmpty():
        arrivals_df = _filter_since_oldest_file(new_files_df, feed_df).select(
            *_file_metadata_columns(), "arrived_at"
        )
        stats_df = arrivals_df.groupBy(*_FILE_SCHEMA).agg(
            F.max("arrived_at").alias("newest_arrival")
        )
        stats_table.append(new_files_df.join(stats_df, [*_FILE_SCHEMA], "left"))
        tidy(stats_table)
    recent_files_df = stats_table.read().filter(
        F.col("newest_arrival") > time_literal(since)
    )
    return _filter_since_oldest_file(
        recent_files_df.join(files_df, [*_FILE_SCHEMA], "left_semi"), feed_df
    )
