"""Tests for benchmark decontamination against hand-computed results."""

from collections import Counter

import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import BENCHMARK_SCHEMA, make_df
from tillhouse.llm.decontamination import ContaminationDetector

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "three, four: five six"),
    (3, "Émile ran"),
    (4, ""),
]
DOCS = [
    (1, "- Zero. ONE two-three four five six, seven!"),
    (2, "émile ran, one two three"),
    (3, "Émile RAN" + " on" * 38),
    (4, "Émile ran" + " on" * 39),
    (None, None),
    *[(5, "Émile ran")] * 2,
]


@pytest.fixture(scope="module", params=[10**6, 300], ids=["one pass", "several passes"])
def contamination(spark, request):
    input_dfs = make_df(spark, DOCS), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    return ContaminationDetector(
        *input_dfs, width=4, most_broadcast_bytes=request.param
    )


def test_reports_hit_counts_matched_items_and_contamination_flag(contamination):
    report_rows = contamination.report().collect()
    assert Counter(
        (*row[:3], tuple(row["items"]), row.contaminated) for row in report_rows
    ) == {
        (1, 8, 6, ("10", "9"), True): 1,
        (2, 5, 0, (), False): 1,
        (3, 40, 2, ("3",), True): 1,
        (4, 41, 2, ("3",), False): 1,
        (None, 0, 0, (), False): 1,
        (5, 2, 2, ("3",), True): 2,
    }


def test_clean_documents_are_kept_unchanged(spark, contamination):
    expected_df = make_df(spark, DOCS).filter("doc_id IS NULL OR doc_id IN (2, 4)")
    assert collect_rows(contamination.clean_documents()) == collect_rows(expected_df)


def test_removes_only_matched_spans(contamination):
    cleaned_rows = [
        (1, "- Zero. seven!"),
        DOCS[1],
        (3, "on" + " on" * 37),
        (4, "on" + " on" * 38),
    ]
    expected = Counter([*cleaned_rows, (None, None), (5, ""), (5, "")])
    assert collect_rows(contamination.without_spans(), "doc_id", "text") == expected


def test_detects_match_at_end_of_long_text(spark):
    docs = make_df(spark, [(1, "filler é " * 100_000 + "Émile ran")])
    row = (
        ContaminationDetector(docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
        .report()
        .first()
    )
    assert (row.n_words, row.n_hit) == (200_002, 2)
