"""Detect malformed lines and duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import count_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_count, with_running_aggregates
from tillhouse.sources.landing import DeliveredFiles
from tillhouse.sources.scratch import materialize

_HASH_SEEDS = (1, 2, 3)


def find_malformed_lines(deliveries: DeliveredFiles) -> DataFrame:
    """Return malformed lines with their failure reason and ``line_no`` (the header is line 1)."""
    error = F.when(
        F.col("reason").isNotNull(), F.struct("file_name", "reason", "line_text")
    )
    lines_df = deliveries.checked_lines().select(
        "file_id", "row_no", error.alias("fault")
    )
    numbered_df = with_running_aggregates(
        lines_df, ["file_id"], ["row_no"], below_header=running_count()
    )
    return numbered_df.filter(F.col("fault").isNotNull()).select(
        "row_no",
        "file_id",
        "fault.file_name",
        (F.col("below_header") + 1).alias("line_no"),
        "fault.reason",
        "fault.line_text",
    )


def find_duplicate_files(deliveries: DeliveredFiles) -> DataFrame:
    """Match each file to the earliest file with the same header and lines, ignoring line order.

    A file's lines are fingerprinted with three sums of their 64-bit hashes. The sums are
    order-independent but sensitive to duplicate lines, and each task computes partial sums, so the
    lines themselves are never shuffled.
    """
    hashes = (
        F.xxhash64(F.lit(seed), "line_text").cast("decimal(28,0)")
        for seed in _HASH_SEEDS
    )
    fingerprints_df = deliveries.lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.array(*map(F.sum, hashes)).alias("body")
    )
    files_df = materialize(
        deliveries.files.join(fingerprints_df, "file_id", "left")
        .withColumn("line_count", count_or_zero("line_count"))
        .withColumn("content", F.struct("header_line", "line_count", "body"))
    )
    original_id = F.min_by("file_id", F.struct("arrived_at", "file_id")).alias(
        "original_file_id"
    )
    return lookup_join(
        files_df, files_df.groupBy("content").agg(original_id), "content"
    ).select(
        "file_id",
        "file_name",
        "line_count",
        "original_file_id",
        (F.col("file_id") != F.col("original_file_id")).alias("is_repeat"),
    )
