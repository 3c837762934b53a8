"""Detect benchmark contamination in training documents using only built-in Spark functions.

Texts are compared word by word: A-Z is lowercased, and non-alphanumeric ASCII characters are
separators. The benchmark's hashed word windows (n-grams) are broadcast and joined to every position
of every document during the scan. Hits are verified against the words to rule out hash collisions.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, pack_rows, build_key_columns
from tillhouse.llm.stages import checkpoint_stage, stored
from tillhouse.operators.frames import union_by_name, with_column_computed_once

# List each character: Java regex uses a lookup table for these, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Overhead of a broadcast row, on top of the characters in its window and item ids.
_BYTES_PER_ELEMENT, _BYTES_PER_WINDOW = 16, 128


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _explode_window_starts(width: Column | int) -> Column:
    """Emit one row per 1-based window start. ``words`` must have at least ``width`` elements."""
    return F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("start")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``window`` and the ``items`` that contain it."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = with_column_computed_once(items, "words", _words(F.col("text"))).filter(
        F.size("words") > 0
    )
    starts = items.select(
        "item_id",
        "words",
        _explode_window_starts(F.least(F.size("words"), F.lit(width))),
    )
    windows = starts.groupBy(F.slice("words", F.col("start"), width).alias("window"))
    return windows.agg(F.collect_set("item_id").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, min_width: int) -> DataFrame:
    """Find every occurrence of a window. The caller must ensure ``windows`` can be broadcast.

    Each position is hashed once over ``min_width`` words, the width of the shortest window. Full
    windows are compared only where that hash matches their prefix.
    """
    prefixes = windows.select(
        F.xxhash64(F.slice("window", 1, min_width)).alias("beginning"),
        F.size("window").alias("width"),
    ).distinct()
    hashed_windows = windows.withColumn("whole", F.xxhash64("window"))

    tokenized = with_column_computed_once(
        docs.select(*build_key_columns(), "text"), "words", _words(F.col("text"))
    )
    candidate = F.slice("words", F.col("start"), F.col("width"))
    return (
        tokenized.filter(F.size("words") >= min_width)
        .select(*DOC_KEY, "words", _explode_window_starts(min_width))
        .withColumn(
            "beginning", F.xxhash64(F.slice("words", F.col("start"), min_width))
        )
        .join(F.broadcast(prefixes), "beginning")
        .select(
            *DOC_KEY,
            F.size("words").alias("of_words"),
            "start",
            "width",
            candidate.alias("found"),
        )
        .withColumn("whole", F.xxhash64("found"))
        .join(F.broadcast(hashed_windows), "whole")
        .filter(F.col("found") == F.col("window"))
        .select(*DOC_KEY, "of_words", "start", "width", "items")
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _find_hits_by_row(
    docs: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    windows = stored(_build_benchmark_windows(benchmark, width))
    elements = F.concat("window", "items")
    element_bytes = F.octet_length(
        F.array_join(elements, "")
    ) + _BYTES_PER_ELEMENT * F.size(elements)
    min_width, total_bytes = windows.agg(
        F.min(F.size("window")), F.sum(element_bytes + _BYTES_PER_WINDOW)
    ).first()

    num_buckets = max(math.ceil((total_bytes or 0) / max_bytes), 1)
    bucket = F.pmod(F.xxhash64("window"), F.lit(num_buckets))
    bucket_hits = [
        _hits(docs, windows.filter(bucket == i), min_width or width)
        for i in range(num_buckets)
    ]
    hits = (
        bucket_hits[0] if num_buckets == 1 else union_by_name(map(stored, bucket_hits))
    )
    hit_positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    return hits.groupBy(*DOC_KEY, "of_words").agg(
        _collect_array_union(hit_positions).alias("hit_words"),
        _collect_array_union(F.col("items")).alias("items"),
    )


class ContaminationDetector:
    """Finds occurrences of ``benchmark`` (``item_id``, ``text``) windows in ``docs``.

    A window is ``width`` consecutive words of an item, or all words of a shorter item. A document
    is contaminated if matching windows cover at least ``1 / one_in`` of its words. If the windows
    exceed ``most_broadcast_bytes``, they are split into buckets and searched in several passes.

    A null text has no words. Items with a null id are matched but not listed, and duplicate items
    count once. Every document row gets its own result, even if its id is null or duplicated.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        width: int = 13,
        one_in: int = 20,
        most_broadcast_bytes: int = 128 << 20,
    ):
        self._docs, self._one_in = docs, one_in
        self._hits = checkpoint_stage(
            docs.sparkSession,
            lambda: _find_hits_by_row(docs, benchmark, width, most_broadcast_bytes),
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``items`` ids and ``contaminated``."""
        n_words = F.regexp_count(
            F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
        ).cast("long")
        word_counts = self._docs.select(
            "doc_id", *build_key_columns(), n_words.alias("n_words")
        )
        return word_counts.join(self._hits, DOC_KEY, "left").select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            F.coalesce(self._is_contaminated(), F.lit(False)).alias("contaminated"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        contaminated_keys = stored(
            self._hits.filter(self._is_contaminated()).select(*DOC_KEY)
        )
        return (
            pack_rows(self._docs)
            .join(contaminated_keys, DOC_KEY, "left_anti")
            .select("row.*")
        )

    def without_spans(self) -> DataFrame:
        """Return all rows, removing matched words and their trailing separators from ``text``."""
        text = F.col("row.text")
        segments = F.regexp_extract_all(
            text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        joined = pack_rows(self._docs).join(self._hits, DOC_KEY, "left")
        joined = with_column_computed_once(
            joined, "pieces", F.when(F.col("hit_words").isNotNull(), segments)
        )
        clean_positions = F.array_except(
            F.sequence(F.lit(1), F.array_size("pieces")), "hit_words"
        )
        clean_body = F.array_join(
            F.transform(clean_positions, lambda pos: F.element_at("pieces", pos)), ""
        )
        clean_text = F.concat(
            F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), clean_body
        )
        row = F.col("row").withField("text", F.coalesce(clean_text, text))
        return joined.select(row.alias("row")).select("row.*")

    def _is_contaminated(self) -> Column:
        return F.array_size("hit_words").cast("long") * self._one_in >= F.col(
            "of_words"
        )
