"""Groups identical text spans from across the corpus into small blocks.

A *window* is a fixed number of consecutive units (words or bytes). Its *anchor* is the minimum hash
of its shorter n-grams (winnowing; Schleimer et al., 2003), so equal windows have equal anchors.
Adjacent windows usually share an anchor, and together form a *passage*. Every window belongs to
exactly one passage, and can only match windows in passages with the same anchor. The steps are:

1. Count anchors only. A passage whose anchor occurs once is never extracted from its document.
2. Partition the other passages into blocks by anchor, merging duplicates into one row with a count.
3. Search each block independently with an operator, and join the results back to every occurrence.

Hashes only determine partitioning; the search compares the text itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_counts, find_runs
from tillhouse.llm.documents import DOC_KEY, build_key_columns, encode_utf8
from tillhouse.llm.stages import checkpoint_stage, stored
from tillhouse.llm.tasks import (
    Batches,
    map_column_batches,
    map_partition_rows,
    make_scalar_udf,
    rebatch_by_key,
)

MAX_PER_ANCHOR = 2_000

# A passage's windows are represented as a bitmask in one signed 64-bit integer.
_MAX_WINDOWS = 63
_BLOCK_ROWS = 1_000
_SLICE_WINDOWS = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_ENTRY_SCHEMA = "anchor long, passage_id binary, content binary, copies long, doc_order long, start long"


class RemovalMasks(NamedTuple):
    """Per-passage bitmasks of the windows to remove from the first and from later occurrences."""

    in_first: np.ndarray
    in_others: np.ndarray


class TextUnit(NamedTuple):
    """Defines how text is split into window units, rejoined and encoded as integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]
    separator: bytes


BYTE_UNIT = TextUnit(bytes, bytes, lambda data: np.frombuffer(data, np.uint8), b"")
WORD_UNIT = TextUnit(
    bytes.split,
    b" ".join,
    lambda words: np.fromiter(map(crc32, words), np.uint64),
    b" ",
)


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and of its inverse, modulo 2**64."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class TextWindows:
    """Sliding windows of ``length`` units over a text."""

    unit: TextUnit
    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window needs at least one unit")

    @property
    def grams(self) -> int:
        """The number of n-grams per window, and thus the maximum number of windows per passage."""
        return min(_MAX_WINDOWS, self.length - self.length // 3)

    def passages(
        self, units: Sequence
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield passage anchors, start offsets and end offsets, one slice of the text at a time."""
        for offset, _, anchors in self._slices(units):
            starts, counts = find_runs(anchors)
            if counts.max() > self.grams:
                # Periodic text can repeat one anchor indefinitely, so split long runs.
                run, step = expand_counts(-(-counts // self.grams))
                starts = starts[run] + step * self.grams
                counts = np.minimum(counts[run] - step * self.grams, self.grams)
            yield anchors[
                starts
            ], offset + starts, offset + starts + counts + self.length - 1

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the hash of each n-gram that is the minimum of some window, once per position."""
        anchor_chunks = [np.empty(0, np.int64)]
        padding = np.full(self.grams - 1, np.iinfo(np.int64).min)
        for _, hashes, anchors in self._slices(self.unit.split(text)):
            padded = np.concatenate([padding, anchors, padding])
            anchor_chunks.append(
                hashes[hashes == _sliding_extremum(np.maximum, padded, self.grams)]
            )
        return np.concatenate(anchor_chunks)

    def each(self, text: bytes) -> list[bytes]:
        units = self.unit.split(text)
        starts = range(len(units) - self.length + 1)
        return [self.unit.join(units[start : start + self.length]) for start in starts]

    def mask(self, offset, length):
        """Return the bitmask of windows within a span of a passage. Accepts scalars or arrays."""
        return (
            (2**_MAX_WINDOWS - 1) >> (_MAX_WINDOWS - 1 + self.length - length) << offset
        )

    def covered(
        self, starts: Sequence[int], masks: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Merge the marked windows of the passages at ``starts`` into maximal spans."""
        masks_by_start, spans = defaultdict(int), []
        for start, mask in zip(starts, masks):
            masks_by_start[start] |= mask
        for start, mask in sorted(masks_by_start.items()):
            while mask:
                lowest_bit = mask & -mask
                run = mask & ~(mask + lowest_bit)
                mask ^= run
                span_start = start + lowest_bit.bit_length() - 1
                if spans and span_start <= spans[-1][1]:
                    span_start = spans.pop()[0]
                spans.append((span_start, start + run.bit_length() - 1 + self.length))
        return spans

    def _slices(self, units: Sequence) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each slice's start offset, n-gram hashes and window anchors."""
        gram_size = self.length - self.grams + 1
        powers, inverses = _compute_hash_powers(_SLICE_WINDOWS + self.length)
        for offset in range(0, len(units) - self.length + 1, _SLICE_WINDOWS):
            encoded = self.unit.numbers(
                units[offset : offset + _SLICE_WINDOWS + self.length - 1]
            )
            sums = np.zeros(len(encoded) + 1, np.uint64)
            np.cumsum(encoded * powers[1 : len(sums)], out=sums[1:])
            hashes = (
                (sums[gram_size:] - sums[:-gram_size])
                * inverses[: len(sums) - gram_size]
            ).view(np.int64)
            yield offset, hashes, _sliding_extremum(np.minimum, hashes, self.grams)


def _passage_id(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _merge_duplicate_passages(block: pa.Table) -> pa.Table:
    """Merge consecutive duplicate passages, keeping the earliest row and summing ``copies``."""
    starts, _ = find_runs(
        block["passage_id"].chunk(0).dictionary_encode().indices.to_numpy()
    )
    copies = np.add.reduceat(block["copies"].to_numpy(), starts)
    return (
        block.take(starts)
        .drop_columns("copies")
        .append_column("copies", pa.array(copies))
    )


def _deduplicate_passages(entries_df: DataFrame) -> DataFrame:
    """Merge duplicate passages across tasks. Partial aggregation limits the shuffle for hot keys."""
    merged_df = entries_df.groupBy("anchor", "passage_id", "content").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("doc_order", "start")).alias("first"),
    )
    return merged_df.select("*", "first.*").drop("first")


@dataclass(frozen=True)
class PassageSearch:
    """Runs a per-block search over the passages of ``docs`` that may contain a repeated window.

    A block has one row per distinct passage: its ``content``, its number of ``copies``, and the
    ``doc_order`` and ``start`` of its earliest occurrence.

    A block has at most ``most_per_anchor`` rows per anchor. Passages with a *hot* anchor, one that
    exceeds this limit (flagged in the ``busy`` column), are deduplicated before partitioning. If
    the group is still *oversized*, as with boilerplate in many different contexts, its passages
    are split into single windows, each treated as a passage with its own anchor. This changes how
    the work is distributed, but never which windows count as repeated.

    Both sides of the large joins come directly from a shuffle, so adaptive query execution can
    split partitions skewed by a hot anchor, passage or row.
    """

    docs: DataFrame
    windows: TextWindows
    most_per_anchor: int = MAX_PER_ANCHOR

    def find(
        self, search_block: Callable[[pa.Table], Iterable], schema: str
    ) -> DataFrame:
        """Return the matches for each passage occurrence, with its document key and ``start``.

        ``search_block`` returns arrays: row indices into the block, then the columns in ``schema``.
        """

        def build_matches() -> DataFrame:
            passages_df = checkpoint_stage(self.docs.sparkSession, self._cuts)
            passage_matches_df, window_matches_df = self._search(
                passages_df, search_block, schema
            )
            passage_matches_df = passage_matches_df.withColumn("offset", F.lit(0))
            matches_df = self._occurrences(
                passages_df, passage_matches_df.unionByName(window_matches_df)
            )
            return matches_df.withColumn(
                "start", F.col("start") + F.col("offset")
            ).drop("offset")

        return checkpoint_stage(self.docs.sparkSession, build_matches)

    def remove(self, mark_block: Callable[[pa.Table], RemovalMasks]) -> DataFrame:
        """Remove the marked windows from their documents.

        For every input row, returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans``
        (zero-based ``start``, exclusive ``end``) and the remaining bytes as ``kept``.
        """
        windows, unit = self.windows, self.windows.unit

        def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, text, starts, masks in rows:
                units, spans = unit.split(text), windows.covered(
                    starts or (), masks or ()
                )
                bounds = [0, *(bound for span in spans for bound in span), len(units)]
                segments = (
                    unit.join(units[a:b])
                    for a, b in zip(bounds[::2], bounds[1::2])
                    if a < b
                )
                num_removed = sum(end - start for start, end in spans)
                yield doc_id, len(units), num_removed, spans, unit.separator.join(
                    segments
                )

        masks_df = checkpoint_stage(
            self.docs.sparkSession, lambda: self._marks(mark_block)
        )
        marked_df = self._texts().join(masks_df, DOC_KEY, "left")
        return map_partition_rows(
            marked_df.select("doc_id", "content", "marks.start", "marks.mask"),
            remove_spans,
            "doc_id long, n_units long, n_removed long, "
            "spans array<struct<start: long, end: long>>, kept binary",
        )

    def _texts(self) -> DataFrame:
        return self.docs.select(
            "doc_id", *build_key_columns(), encode_utf8().alias("content")
        )

    def _repeated_anchors(self) -> DataFrame:
        """Return each row's repeated anchors and hot anchors, omitting rows that have none."""
        anchors_udf = make_scalar_udf(
            self.docs.sparkSession, self.windows.anchors, "array<long>"
        )
        row_anchors_df = stored(
            self._texts().select("row_hash", anchors_udf("content").alias("anchors"))
        )
        anchors_df = row_anchors_df.select(
            "row_hash", F.explode("anchors").alias("anchor")
        )
        repeated_df = stored(anchors_df.groupBy("anchor").count().filter("count > 1"))
        hot_anchor = F.when(F.col("count") > self.most_per_anchor, F.col("anchor"))
        return (
            anchors_df.join(repeated_df, "anchor")
            .groupBy("row_hash")
            .agg(
                F.collect_set("anchor").alias("repeated"),
                F.collect_set(hot_anchor).alias("busy"),
            )
        )

    def _cuts(self) -> DataFrame:
        """Extract each row's distinct passages that have a repeated anchor, with their ``starts``."""
        windows = self.windows

        def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
            for *key, text, repeated, hot_anchors in rows:
                units = windows.unit.split(text)
                repeated = set(repeated)
                hot_anchors = set(hot_anchors)
                starts_by_passage = defaultdict(list)
                for columns in windows.passages(units):
                    for anchor, start, end in zip(
                        *(column.tolist() for column in columns)
                    ):
                        if anchor in repeated:
                            starts_by_passage[
                                anchor, windows.unit.join(units[start:end])
                            ].append(start)
                for (anchor, content), starts in starts_by_passage.items():
                    yield *key, starts, anchor, anchor in hot_anchors, _passage_id(
                        content
                    ), content

        repeated_df = checkpoint_stage(self.docs.sparkSession, self._repeated_anchors)
        return map_partition_rows(
            self._texts()
            .join(repeated_df, "row_hash")
            .select(*DOC_KEY, "content", "repeated", "busy"),
            extract_passages,
            "doc_order long, row_hash long, starts array<long>, "
            "anchor long, busy boolean, passage_id binary, content binary",
        )

    def _single_windows(self, entries_df: DataFrame) -> DataFrame:
        """Explode passages into one entry per window, with its parent passage id and ``offset``."""
        windows = self.windows

        def explode_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, parent_id, passage, copies, doc_order, start in rows:
                for offset, content in enumerate(windows.each(passage)):
                    window_id = _passage_id(content)
                    anchor = int.from_bytes(window_id[:8], signed=True)
                    yield anchor, window_id, content, copies, doc_order, start + offset, parent_id, offset

        return map_partition_rows(
            entries_df, explode_windows, f"{_ENTRY_SCHEMA}, whole_id binary, offset int"
        )

    def _search(
        self,
        passages_df: DataFrame,
        search_block: Callable[[pa.Table], Iterable],
        schema: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Return passage matches and window matches (with ``offset``), keyed by ``passage_id``."""

        def search_blocks(batches: Batches) -> Iterator[Iterable]:
            for block in map(
                _merge_duplicate_passages,
                rebatch_by_key(batches, "anchor", _BLOCK_ROWS),
            ):
                row_idx, *columns = search_block(block)
                yield block["passage_id"].chunk(0).take(row_idx), *columns

        def search(entries_df: DataFrame) -> DataFrame:
            blocks_df = entries_df.repartition("anchor")
            blocks_df = blocks_df.sortWithinPartitions(
                "anchor", "passage_id", "doc_order", "start"
            )
            return map_column_batches(
                blocks_df, search_blocks, f"passage_id binary, {schema}"
            )

        def select_entries(condition: str) -> DataFrame:
            exprs = "bigint(size(starts)) AS copies", "doc_order", "starts[0] AS start"
            return passages_df.filter(condition).selectExpr(
                "anchor", "passage_id", "content", *exprs
            )

        hot_df = stored(_deduplicate_passages(select_entries("busy")))
        counts_df = hot_df.groupBy("anchor").count()
        oversized_df = stored(
            counts_df.filter(F.col("count") > self.most_per_anchor).select("anchor")
        )
        unsplit_df = select_entries("NOT busy").unionByName(
            hot_df.join(oversized_df, "anchor", "anti")
        )
        windows_df = stored(
            self._single_windows(hot_df.join(oversized_df, "anchor", "semi"))
        )
        parents_df = windows_df.select("passage_id", "whole_id", "offset")
        window_matches_df = parents_df.join(
            search(_deduplicate_passages(windows_df)), "passage_id"
        ).drop("passage_id")
        return stored(search(unsplit_df)), window_matches_df.withColumnRenamed(
            "whole_id", "passage_id"
        )

    def _occurrences(self, passages_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        joined_df = passages_df.select("passage_id", *DOC_KEY, "starts").join(
            matches_df, "passage_id"
        )
        return joined_df.withColumn("start", F.explode("starts")).drop(
            "passage_id", "starts"
        )

    def _marks(self, mark_block: Callable[[pa.Table], RemovalMasks]) -> DataFrame:
        """Return the start offsets and removal masks of marked passages, for rows that have any."""

        def get_marked_rows(block: pa.Table) -> list[np.ndarray]:
            masks = mark_block(block)
            row_idx = np.flatnonzero(masks.in_first | masks.in_others)
            columns = *masks, block["doc_order"].to_numpy(), block["start"].to_numpy()
            return [row_idx, *(column[row_idx] for column in columns)]

        passages_df = checkpoint_stage(self.docs.sparkSession, self._cuts)
        schema = "in_first long, in_others long, first_order long, first_start long"
        passage_masks_df, window_masks_df = self._search(
            passages_df, get_marked_rows, schema
        )

        # Merge window masks per passage before the join fans out to its many occurrences.
        passage_start = (F.col("first_start") - F.col("offset")).alias("first_start")
        merged_masks_df = window_masks_df.groupBy(
            "passage_id", "first_order", passage_start
        ).agg(
            *(
                F.expr(f"bit_or(shiftleft({field}, offset)) AS {field}")
                for field in RemovalMasks._fields
            )
        )
        mask = F.expr(
            "if(doc_order = first_order AND start = first_start, in_first, in_others)"
        )
        return (
            self._occurrences(
                passages_df, passage_masks_df.unionByName(merged_masks_df)
            )
            .withColumn("mask", mask)
            .filter("mask != 0")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set(F.struct("start", "mask")).alias("marks"))
        )
