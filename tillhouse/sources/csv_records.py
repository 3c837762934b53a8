"""Read CSV records in parallel, including quoted values that contain line breaks.

Spark can split a text file anywhere, but a task cannot tell whether its block starts inside a
quoted value. Only a line with an odd number of quotes toggles the quote state, so counting those
lines per block gives each block's initial state. Only multiline records need to be reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import has_valid_quoting
from tillhouse.functions.money import count_or_zero
from tillhouse.sources.scratch import materialize

POSITION_COLUMNS = ("file_name", "file_block_start", "line")

_BLOCK_KEYS = ["path", "file_name", "file_block_start"]

# A value spanning more lines than this is treated as an unclosed quote.
_MAX_LINES = 10_000


class MalformedCsvError(ValueError):
    """Raised when a CSV export has an invalid header or ambiguous record boundaries."""


def raise_csv_error(message: str, text: Column) -> Column:
    """Return an expression that fails the job, reporting the file name and the start of ``text``."""
    return F.raise_error(
        F.concat("file_name", F.lit(f": {message}: "), F.left(text, F.lit(500)))
    )


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_content() -> Column:
    return F.btrim("text", F.lit(" \t\r")) != ""


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number lines, splitting only on LF to preserve carriage returns inside values."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (quote_count % 2 == 1).alias("toggles"),
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's line range, count of preceding quote toggles and header line, if any."""
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("file_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            F.count_if("toggles").alias("own_toggles"),
            F.min(F.when(F.col("toggles"), F.col("line"))).alias("first_toggle"),
            F.min(F.when(_has_content(), F.col("line"))).alias("header"),
        )
        .withColumns(
            {
                "before": count_or_zero(F.sum("own_toggles").over(preceding_window)),
                "ends_open": F.sum("own_toggles").over(file_window) % 2 == 1,
                "header": F.when(
                    F.count("header").over(preceding_window) == 0, F.col("header")
                ),
            }
        )
    )


def _find_multiline_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to a ``record`` number unique within its file."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    text = F.col("text")
    opening_lines_df = (
        lines_df.filter("toggles")
        .join(blocks_df, _BLOCK_KEYS)
        .withColumn("toggle", F.col("before") + F.row_number().over(block_window))
        .withColumn("last", F.coalesce(F.lead("line").over(block_window), "last"))
        .filter("toggle % 2 = 1")
    )
    opens_quoted_value = has_valid_quoting(F.concat(text, F.lit('"')))
    first_line = F.when(opens_quoted_value, F.col("line")).otherwise(
        raise_csv_error("bad quoting", text)
    )
    continuation_blocks_df = blocks_df.filter("before % 2 = 1")
    spans_df = opening_lines_df.select(
        "file_name", "toggle", first_line.alias("first"), "last"
    ).union(
        continuation_blocks_df.select(
            "file_name", "before", "first", F.coalesce("first_toggle", "last")
        )
    )
    quote_error = raise_csv_error(
        "a quote is left open", F.lit(f"a value has over {_MAX_LINES} lines")
    )
    last_line = F.when(
        F.col("last") - F.col("first") < _MAX_LINES, F.col("last")
    ).otherwise(quote_error)
    return spans_df.select("toggle", F.explode(F.sequence("first", last_line))).toDF(
        "record", "line"
    )


def _merge_multiline_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return one row per record, merging each multiline record at its first line's position."""
    multiline_df = materialize(_find_multiline_records(lines_df, blocks_df))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*POSITION_COLUMNS, "text"))
    ).alias("pieces")
    grouped_df = (
        lines_df.join(multiline_df, "line").groupBy("path", "record").agg(sorted_lines)
    )
    return (
        lines_df.join(multiline_df, "line", "left_anti")
        .select(*POSITION_COLUMNS, "text")
        .union(
            grouped_df.select(
                *(F.col("pieces")[0][name] for name in POSITION_COLUMNS),
                F.array_join("pieces.text", "\n"),
            )
        )
    )


def read_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the header shared by all files at ``path``, and each record's ``text`` and position.

    Supports LF and CRLF line endings. Blank lines are skipped.
    """
    # Raw lines do not benefit from Parquet encodings, so rely on compression to reduce their size.
    lines_df = materialize(_read_numbered_lines(spark, path), compression="zstd")
    blocks_df = materialize(_summarize_blocks(lines_df))
    header_lines_df = blocks_df.select(
        F.col("header").alias("line"), "ends_open"
    ).dropna()
    text = _strip_line_ending(F.col("text")).alias("text")
    headers = (
        lines_df.join(header_lines_df, "line")
        .groupBy(text)
        .agg(F.max(F.when(F.col("ends_open"), F.col("file_name"))).alias("left_open"))
        .withColumn("toggles", blocks_df.agg(F.sum("own_toggles")).scalar())
        .take(2)
    )
    if not headers or "\r" in headers[0].text:
        raise MalformedCsvError(f"no readable header in {path}")
    if len(headers) > 1:
        raise MalformedCsvError(
            f"a part's header does not conform to the others in {path}"
        )
    if headers[0].left_open:
        raise MalformedCsvError(f"{headers[0].left_open}: a quote is left open")

    records_df = (
        _merge_multiline_records(lines_df, blocks_df)
        if headers[0].toggles
        else lines_df
    )
    records_df = records_df.filter(_has_content()).join(
        header_lines_df, "line", "left_anti"
    )
    return headers[0].text, records_df.select(*POSITION_COLUMNS, text)
