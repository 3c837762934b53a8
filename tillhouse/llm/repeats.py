"""Finds repeated byte strings with enhanced suffix arrays, and keeps only their first occurrence.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest into a
tree. A single stack-based scan traverses it bottom-up (Abouelhoda et al., 2004). An interval whose
suffixes are not all preceded by the same byte is a maximal repeat, and lists all its occurrences.

Each block of passages has its own suffix array, and all occurrences of a long string are
co-located in one block (see :mod:`tillhouse.llm.passages`). Repeats are maximal within their
passages: a repeat longer than a passage is reported as a chain of overlapping groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_counts
from tillhouse.llm.documents import MAX_DOC_ORDER
from tillhouse.llm.passages import (
    BYTE_UNIT,
    MAX_PER_ANCHOR,
    RemovalMasks,
    PassageSearch,
    TextWindows,
)

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_NO_BYTE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its text index, offset and preceding byte.

    ``common`` is the length of the longest common prefix (LCP) with the previous suffix.
    """

    text: np.ndarray
    offset: np.ndarray
    preceding: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], copies: np.ndarray, min_bytes: int
    ) -> SuffixArray:
        """Index suffixes of at least ``min_bytes``. A duplicated text's full suffix is added twice."""
        sizes = np.fromiter(map(len, texts), np.int64)
        text_idx, offset = expand_counts(sizes - min_bytes + 1)
        duplicate_idx = np.flatnonzero(copies > 1)
        text_idx = np.append(text_idx, duplicate_idx)
        offset = np.append(offset, np.zeros_like(duplicate_idx))

        width = max(int(sizes.max()) + 1, 8)
        data = np.frombuffer(
            b"".join(text.ljust(2 * width, _PADDING) for text in texts), np.uint8
        )
        starts = text_idx * 2 * width + offset
        # Presort by the first eight bytes to reduce the work in the slower string sort.
        prefixes = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[starts]
        prefix_order = np.argsort(prefixes.astype(np.uint64))
        suffixes = sliding_window_view(data, width)[starts[prefix_order]]
        suffix_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
        order = prefix_order[suffix_order]
        suffixes = suffixes[suffix_order]
        text_idx = text_idx[order]
        offset = offset[order]
        starts = starts[order]

        lengths = sizes[text_idx] - offset
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        lcp = np.append(
            0,
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
        )
        preceding = np.where(offset > 0, data[starts - 1].astype(np.int16), _NO_BYTE)
        return cls(text_idx, offset, preceding, lcp)

    def maximal_intervals(self, min_bytes: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first rank, last rank + 1) per maximal repeat of at least ``min_bytes``."""
        depth = np.append(np.where(self.common >= min_bytes, self.common, 0), 0)
        preceding = self.preceding
        left_differs = np.zeros(len(depth), bool)
        left_differs[1:-1] = (preceding[1:] != preceding[:-1]) | (
            preceding[1:] == _NO_BYTE
        )

        # Skip subtrees whose suffixes all share a preceding byte: they contain no maximal repeats.
        subtree = np.cumsum(depth == 0)
        is_left_diverse = np.bincount(subtree, left_differs & (depth > 0)) > 0
        is_candidate = (depth > 0) & is_left_diverse[subtree]
        ranks = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))

        stack, last_change = [(0, 0)], 0
        steps = zip(ranks.tolist(), depth[ranks].tolist(), left_differs[ranks].tolist())
        for rank, length, left_changed in steps:
            first_rank = rank - 1
            while length < stack[-1][0]:
                repeat_length, first_rank = stack.pop()
                if last_change > first_rank:
                    yield repeat_length, first_rank, rank
            if length > stack[-1][0]:
                stack.append((length, first_rank))
            if left_changed:
                last_change = rank


class BlockRepeatGroups:
    """The maximal repeats in one block of passages, as arrays with one entry per occurrence.

    ``rank`` is the occurrence's index in the suffix array, ``length`` is the repeat length, and
    ``first`` is the rank of the repeat's earliest occurrence in the corpus. ``place`` is a sort key
    that orders all suffixes by corpus position.
    """

    def __init__(self, passages: pa.Table, min_bytes: int):
        texts = passages["content"].to_pylist()
        copies = passages["copies"].to_numpy()
        self.index = index = SuffixArray.of(texts, copies, min_bytes)
        doc_orders, doc_idx = np.unique(
            passages["doc_order"].to_numpy(), return_inverse=True
        )
        self.doc_order = doc_orders[doc_idx[index.text]]
        self.start = passages["start"].to_numpy()[index.text] + index.offset
        self.place = doc_idx[index.text] << 32 | self.start

        intervals = list(index.maximal_intervals(min_bytes))
        lengths, starts, ends = np.array(intervals, int).reshape(-1, 3).T
        group, offset = expand_counts(ends - starts)
        self.rank = starts[group] + offset
        self.length = lengths[group]
        positions = self.place[self.rank]
        is_first = (
            positions
            == np.minimum.reduceat(positions, np.flatnonzero(offset == 0))[group]
        )
        first_ranks = np.empty(len(lengths), int)
        first_ranks[group[is_first]] = self.rank[is_first]
        self.first = first_ranks[group]


def _list_groups(passages: pa.Table, min_bytes: int) -> np.ndarray:
    groups = BlockRepeatGroups(passages, min_bytes)
    span_columns = (
        groups.index.text[groups.rank],
        groups.index.offset[groups.rank],
        groups.length,
    )
    return np.unique(
        [*span_columns, groups.doc_order[groups.first], groups.start[groups.first]],
        axis=1,
    )


def _mark_later_occurrences(passages: pa.Table, windows: TextWindows) -> RemovalMasks:
    """Build removal masks for all but the first occurrence of each repeat.

    In a passage's later copies, every occurrence is marked, including the first of its group.
    """
    groups = BlockRepeatGroups(passages, windows.length)

    def build_masks(selection: np.ndarray | slice) -> np.ndarray:
        max_lengths = np.zeros_like(groups.place)
        masks = np.zeros(passages.num_rows, np.int64)
        np.maximum.at(max_lengths, groups.rank[selection], groups.length[selection])
        ranks = np.flatnonzero(max_lengths)
        bits = windows.mask(groups.index.offset[ranks], max_lengths[ranks])
        np.bitwise_or.at(masks, groups.index.text[ranks], bits)
        return masks

    return RemovalMasks(
        build_masks(groups.place[groups.rank] > groups.place[groups.first]),
        build_masks(slice(None)),
    )


def find_repeat_groups(
    docs_df: DataFrame, min_bytes: int = 100, max_per_anchor: int = MAX_PER_ANCHOR
) -> DataFrame:
    """Find every occurrence of each maximal repeat of at least ``min_bytes``.

    ``doc_id`` and ``start`` locate the occurrence. ``first_doc_id``, ``first_start`` and ``length``
    identify its group by the earliest occurrence. Input is handled as in :func:`remove_repeats`.
    """
    search = PassageSearch(docs_df, TextWindows(BYTE_UNIT, min_bytes), max_per_anchor)
    schema = "within long, length long, first_order long, first_start long"
    return search.find(partial(_list_groups, min_bytes=min_bytes), schema).select(
        F.nullif("first_order", F.lit(MAX_DOC_ORDER)).alias("first_doc_id"),
        "first_start",
        "length",
        F.nullif("doc_order", F.lit(MAX_DOC_ORDER)).alias("doc_id"),
        (F.col("start") + F.col("within")).alias("start"),
    )


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 100, max_per_anchor: int = MAX_PER_ANCHOR
) -> DataFrame:
    """Remove all but the earliest occurrence of each repeat of at least ``min_bytes`` UTF-8 bytes.

    Repeats are detected on the original input, may overlap, and never span documents. For every
    input row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept``
    bytes, which are binary because a span may end inside a multi-byte character.

    Occurrences are ordered by ``doc_id`` (nulls last), then by start offset. Exact duplicate rows
    therefore tie and get the same result. Null text is treated as empty. Other columns are ignored.
    """
    windows = TextWindows(BYTE_UNIT, min_bytes)
    search = PassageSearch(docs_df, windows, max_per_anchor)
    deduplicated_df = search.remove(partial(_mark_later_occurrences, windows=windows))
    return deduplicated_df.withColumnRenamed("n_units", "n_bytes")
