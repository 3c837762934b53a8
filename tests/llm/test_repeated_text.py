"""Tests for word- and byte-level substring deduplication against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_df, generate_edge_case_documents, generate_text
from tillhouse.llm.passages import BYTE_UNIT, MAX_PER_ANCHOR, TextWindows
from tillhouse.llm.repeats import SuffixArray, remove_repeats, find_repeat_groups
from tillhouse.llm.substrings import (
    ReferenceBlock,
    find_greedy_factors,
    find_long_factors,
    remove_repeated_words,
    get_word_suffixes,
)

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def positions_to_spans(positions: set[int]) -> tuple:
    by_run = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[pos for _, pos in run] for _, run in by_run]
    return tuple((run[0], run[-1] + 1) for run in runs)


def get_sliding_windows(sequence, length):
    return [
        (start, sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def add_long_texts(rows):
    """Append a text hashed in multiple chunks and one that repeats spans crossing chunk boundaries."""
    words = generate_text(random.Random(5), 70_000).split()
    boundary_text = " ".join([" ".join(words)[65_300:65_900], *words[65_500:65_600]])
    return [*rows, (2000, " ".join(words)), (2001, boundary_text)]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("min_words, most", [(35, MAX_PER_ANCHOR), (35, 2), (2, 3)])
def test_removes_all_repeated_word_sequences(spark, min_words, most):
    rows = (
        add_long_texts(generate_edge_case_documents())
        if most == MAX_PER_ANCHOR
        else generate_edge_case_documents()
    )
    texts = [(row[0], tuple((row[1] or "").encode().split())) for row in rows]
    counts = Counter(
        window
        for _, words in texts
        for _, window in get_sliding_windows(words, min_words)
    )
    expected = Counter()
    for doc_id, words in texts:
        starts = [
            start
            for start, window in get_sliding_windows(words, min_words)
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(min_words)}
        remaining_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[
            doc_id,
            len(words),
            len(removed),
            positions_to_spans(removed),
            remaining_text.decode(),
        ] += 1

    actual = remove_repeated_words(make_df(spark, rows), min_words, most).collect()
    assert (
        Counter((*row[:3], tuple(map(tuple, row.spans)), row.text) for row in actual)
        == expected
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("min_bytes, most", [(100, MAX_PER_ANCHOR), (100, 2), (12, 3)])
def test_removes_repeated_substrings_after_first_occurrence(spark, min_bytes, most):
    rows = (
        add_long_texts(generate_edge_case_documents())
        if most == MAX_PER_ANCHOR
        else generate_edge_case_documents()
    )
    texts = [
        (row[0], (row[0] is None, row[0] or 0), (row[1] or "").encode()) for row in rows
    ]
    occurrences = defaultdict(list)
    for _, sort_key, data in texts:
        for start, window in get_sliding_windows(data, min_bytes):
            occurrences[window].append((sort_key, start))
    first_seen = {window: min(positions) for window, positions in occurrences.items()}
    expected = Counter()
    for doc_id, sort_key, data in texts:
        starts = [
            pos
            for pos, window in get_sliding_windows(data, min_bytes)
            if first_seen[window] < (sort_key, pos)
        ]
        removed = {start + offset for start in starts for offset in range(min_bytes)}
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        expected[
            doc_id,
            len(data),
            len(removed),
            positions_to_spans(removed),
            remaining_bytes,
        ] += 1

    actual = remove_repeats(make_df(spark, rows), min_bytes, most).collect()
    assert (
        Counter((*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in actual)
        == expected
    )


def test_repeat_group_lists_all_occurrences(spark):
    shared_text = generate_text(random.Random(2), 40)[:100]
    rows = [
        (5, f"11{shared_text}2"),
        (3, f"3{shared_text}44"),
        (9, f"{shared_text}5{shared_text}"),
        (1, shared_text[:99]),
    ]
    groups_df = find_repeat_groups(make_df(spark, rows))
    occurrences = [(3, 1), (5, 2), (9, 0), (9, 101)]
    assert sorted(map(tuple, groups_df.collect())) == [
        (3, 1, 100, *occurrence) for occurrence in occurrences
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=5, unique=True
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(texts):
    texts = [text.encode() for text in texts]
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for length in range(3, len(text) + 1):
            for start, substring in get_sliding_windows(text, length):
                occurrences[substring].add((text_index, start))

    def is_diverse(neighbours):
        return b"" in neighbours or len(set(neighbours)) > 1

    expected = {
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if len(positions) > 1
        and is_diverse([texts[n][:pos][-1:] for n, pos in positions])
        and is_diverse([texts[n][pos + len(substring) :][:1] for n, pos in positions])
    }
    index = SuffixArray.of(texts, np.ones(len(texts)), 3)
    assert expected == {
        (
            length,
            frozenset(
                zip(index.text[first:end].tolist(), index.offset[first:end].tolist())
            ),
        )
        for length, first, end in index.maximal_intervals(3)
    }


def test_finds_repeat_spanning_greedy_factor_boundary():
    passages = [
        get_word_suffixes(text, 3) for text in (b"a b c d e", b"a b x", b"b c d")
    ]
    block = ReferenceBlock(passages, [1, 1, 1])
    assert list(find_greedy_factors(passages[0], block)) == [(0, 2), (2, 0)]
    assert list(find_long_factors(passages[0], block, 3)) == [(1, 3)]


@HYPOTHESIS_SETTINGS
@given(st.text("abc", max_size=300).map(str.encode), st.integers(1, 120))
def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor(
    data, length
):
    anchors, starts = {}, []
    for columns in TextWindows(BYTE_UNIT, length).passages(data):
        for anchor, begin, end in zip(*columns):
            assert end - begin - length < 63
            for start, window in get_sliding_windows(data[begin:end], length):
                assert anchors.setdefault(window, anchor) == anchor
                starts.append(begin + start)
    assert starts == list(range(len(data) - length + 1))
