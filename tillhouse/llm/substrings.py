"""Removal of duplicate word sequences using relative Lempel-Ziv parsing.

Text is factorized greedily against a reference: each factor is the longest word sequence starting
at the current position that also occurs elsewhere in the reference (Kuruppu et al., 2010). The
reference is the corpus itself, partitioned into suffix-indexed blocks. Each passage is factorized
against the only block that can contain a long match (see :mod:`tillhouse.llm.passages`). This finds
the same spans as searching every block, without a cross join of documents and blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.passages import (
    MAX_PER_ANCHOR,
    WORD_UNIT,
    RemovalMasks,
    PassageSearch,
    TextWindows,
)


def get_word_suffixes(passage: bytes, min_words: int) -> list[bytes]:
    """Return the suffixes of at least ``min_words`` words, with a space after every word."""
    text = passage + b" "
    leading = text.split(b" ", text.count(b" ") - min_words)[:-1]
    return [
        text[start:]
        for start in accumulate((len(word) + 1 for word in leading), initial=0)
    ]


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


class ReferenceBlock:
    """Sorted suffix index. Duplicated passages are indexed twice so that they match themselves."""

    def __init__(self, passages: Sequence[list[bytes]], copy_counts: Sequence[int]):
        self._suffixes: list[bytes] = []
        for suffixes, count in zip(passages, copy_counts):
            self._suffixes += suffixes * min(count, 2)
        self._suffixes.sort()

    def longest_factor(self, suffix: bytes) -> int:
        """Return the word count of the longest prefix an indexed suffix shares with another."""
        pos = bisect_left(self._suffixes, suffix)
        neighbours = (
            self._suffixes[max(pos - 1, 0) : pos] + self._suffixes[pos + 1 : pos + 2]
        )
        return max(
            (_count_common_prefix_words(suffix, other) for other in neighbours),
            default=0,
        )


def find_greedy_factors(
    suffixes: list[bytes], block: ReferenceBlock
) -> Iterator[tuple[int, int]]:
    """Yield the greedy factors of a passage as (start, length). Length 0 denotes a literal word."""
    start = 0
    while start < len(suffixes):
        length = block.longest_factor(suffixes[start])
        yield start, length
        start += max(length, 1)


def find_long_factors(
    suffixes: list[bytes], block: ReferenceBlock, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield factors of at least ``min_words`` words that cover every repeated window of a passage.

    A greedy parse can split a repeat, so windows that span a factor boundary are also checked.
    """
    for start, length in find_greedy_factors(suffixes, block):
        if length >= min_words:
            yield start, length
        boundary = start + length
        window_start = max(start + 1, boundary - min_words + 1)
        while window_start < min(boundary, len(suffixes)):
            match_length = block.longest_factor(suffixes[window_start])
            if match_length >= min_words:
                yield window_start, match_length
            window_start += max(match_length - min_words + 1, 1)


def _mark_factors(passages: pa.Table, windows: TextWindows) -> RemovalMasks:
    suffixes = [
        get_word_suffixes(text, windows.length)
        for text in passages["content"].to_pylist()
    ]
    block = ReferenceBlock(suffixes, passages["copies"].to_pylist())
    masks = np.zeros(len(suffixes), np.int64)
    for row, passage_suffixes in enumerate(suffixes):
        for start, length in find_long_factors(passage_suffixes, block, windows.length):
            masks[row] |= windows.mask(start, length)
    return RemovalMasks(masks, masks)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, max_per_anchor: int = MAX_PER_ANCHOR
) -> DataFrame:
    """Remove every occurrence of each sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and may overlap or occur within one document. Returns one row per input
    row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` in words, and ``text``
    (the remaining words, joined by single spaces).

    Null text is treated as empty. IDs do not affect matching and may be null or duplicated. A
    duplicate row counts as another occurrence, so the text is removed from both rows. Other columns
    are ignored.
    """
    windows = TextWindows(WORD_UNIT, min_words)
    search = PassageSearch(docs, windows, max_per_anchor)
    return search.remove(partial(_mark_factors, windows=windows)).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )
