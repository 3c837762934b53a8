"""Tests for source mixing.

The knapsack solver is checked against brute force, and targets against iterative redistribution.
"""

import random
from collections import Counter, defaultdict
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_rows
from tests.llm.corpora import make_df, generate_edge_case_documents
from tillhouse.llm import jobs
from tillhouse.llm.mixing import SourceMixer, fit_budget


def count_total_words(lengths, counts):
    return sum(length * count for length, count in zip(lengths, counts))


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: budget_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(histogram, data):
    lengths, counts = zip(*sorted(histogram.items(), reverse=True))
    budget = data.draw(st.integers(0, count_total_words(lengths, counts)))
    subset_sums = (
        count_total_words(lengths, selection)
        for selection in product(*(range(n + 1) for n in counts))
    )
    selection = fit_budget(lengths, counts, budget)
    assert all(0 <= selected <= count for selected, count in zip(selection, counts))
    assert count_total_words(lengths, selection) == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = range(20_000, 0, -1)
    counts = [10**10 // length for length in lengths]
    budget = count_total_words(lengths, counts) * 3 // 7
    selection = fit_budget(lengths, counts, budget)
    assert count_total_words(lengths, selection) == budget
    assert all(
        selected / count == pytest.approx(3 / 7, 1e-3)
        for selected, count in zip(selection, counts)
    )


@pytest.mark.usefixtures("at_scale")
def test_mixing_meets_source_targets_on_edge_case_documents(spark):
    rows = generate_edge_case_documents() + [(77, None, None, "only empty")]
    sizes = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source].append(len((text or "").encode().split()))
    targets = compute_expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )

    docs = make_df(spark, rows)
    mixer = SourceMixer(docs)
    plan_df = jobs.build_mix_plan(mixer)
    plan_rows = plan_df.collect()
    assert Counter(row.doc_id for row in plan_rows) == Counter(row[0] for row in rows)
    for row in plan_rows:
        assert row.repeats in (0, 1, 2) and row.source_size == sum(sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])

    mixed_df = mixer.mixed(plan_df)
    assert collect_rows(mixed_df).keys() <= collect_rows(docs).keys()
    words_by_source = Counter()
    for row in mixed_df.collect():
        words_by_source[row.source] += len(row.text.encode().split())
    for source, target in targets.items():
        assert words_by_source[source] == sum(
            r.size * r.repeats for r in plan_rows if r.source == source
        )
        assert abs(words_by_source[source] - target) <= max(sizes[source]) / 2 + 1


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 4), None, rng.choice("ab")) for n in range(300)]
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")

    def sample_documents(docs, seed):
        mixer = SourceMixer(docs)
        plan_df = mixer.plan(
            mixer.targets(weights_df, budget_share=0.25, most_repeats=1), seed
        )
        return collect_rows(plan_df.filter("repeats > 0"), "doc_id", "source", "size")

    baseline = sample_documents(make_df(spark, rows), seed=1)
    assert {source for _, source, _ in baseline} == {"a"}
    assert (
        abs(sum(size for *_, size in baseline) - sum(len(r[1]) for r in rows) / 8)
        <= 0.5
    )
    assert baseline == sample_documents(
        make_df(spark, rows[::-1]).repartition(7), seed=1
    )
    assert baseline != sample_documents(make_df(spark, rows), seed=2)
