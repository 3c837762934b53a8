"""Tests for the corpus pipeline, with each stage reading the previous stage's output."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpora import make_df, generate_text, write_input_tables
from tillhouse.llm import jobs
from tillhouse.llm.stages import stored
from tillhouse.llm.token_files import read_tokens


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (n, generate_text(rng, 60, lang), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    benchmark_text = generate_text(rng, 20)
    unknown_lang = [(100, None), (101, "404 !!"), (102, "αυτό είναι ένα κείμενο")]
    duplicates = [
        clean[3],
        (110, *clean[4][1:]),
        (None, clean[6][1].upper(), "aa", None),
    ]
    contaminated = [(120, f"{generate_text(rng, 60)} {benchmark_text}", "aa", "aa")]
    folder = write_input_tables(tmp_path, benchmark=[(1, benchmark_text)])

    def count_ids(*groups):
        return Counter(row[:1] for rows in groups for row in rows)

    results = [make_df(spark, clean + unknown_lang + duplicates + contaminated)]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stored(stage_fn(spark, results[-1], folder)))
    docs_df, known_lang_df, deduplicated_df, decontaminated_df, mixed_df, tokens_df = (
        results
    )

    assert collect_rows(known_lang_df, "doc_id") == count_ids(
        clean, duplicates, contaminated
    )
    assert collect_rows(deduplicated_df, "doc_id") == count_ids(clean, contaminated)
    assert collect_rows(decontaminated_df, "doc_id") == count_ids(clean)
    assert collect_rows(mixed_df, "source") == {("aa",): 40, ("bb",): 20}
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and collect_rows(mixed_df).keys() <= collect_rows(docs_df).keys()
    )
    assert collect_rows(tokens_df, "doc_id") == collect_rows(mixed_df, "doc_id")


def test_run_writes_token_files_for_edge_case_input(spark, odd_corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    columns = ("doc_id", "start", "n_tokens")
    assert collect_rows(result_df, *columns) == collect_rows(
        read_tokens(spark, str(tmp_path)), *columns
    )

    output_ids = collect_rows(result_df.filter("doc_id != 1000"), "doc_id")
    clean_ids = collect_rows(
        jobs.find_contamination(spark, odd_corpus).filter("NOT contaminated"), "doc_id"
    )
    assert output_ids.keys() <= clean_ids.keys() and set(output_ids.values()) == {1, 2}


def test_run_returns_no_rows_for_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.fixture
def filters(monkeypatch):
    """Replace the stages before tokenization with two filters; return their conditions and call log."""
    conditions = {"first": "doc_id > 1", "second": "doc_id < 4"}
    calls = []

    def make_stage(name):
        def apply_filter(spark, docs_df, folder):
            calls.append(name)
            return docs_df.filter(conditions[name])

        return name, apply_filter

    stages = [*map(make_stage, conditions), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return conditions, calls


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, filters):
    conditions, calls = filters
    source = write_input_tables(tmp_path, documents=[(1, "a"), (2, "b")])
    work_dir = str(tmp_path / "work")

    def run_pipeline(output_name):
        return collect_rows(
            corpus_pipeline.run(spark, source, str(tmp_path / output_name), work_dir),
            "doc_id",
        )

    conditions["second"] = "isnull(assert_true(doc_id < 0))"
    with pytest.raises(PySparkException):
        run_pipeline("tokens")
    conditions["second"] = "doc_id < 4"
    assert run_pipeline("tokens") == {(2,): 1} and calls == [
        "first",
        "second",
        "second",
    ]

    write_input_tables(tmp_path, documents=[(1, "a"), (3, "c"), (4, "d")])
    assert run_pipeline("more tokens") == {(3,): 1} and calls[3:] == ["first", "second"]


@pytest.mark.usefixtures("spark")
def test_cli_reports_stage_counts_and_does_not_overwrite_completed_output(
    tmp_path, filters, capsys
):
    source = write_input_tables(tmp_path, documents=[(n, "word") for n in range(6)])
    arguments = ["--source", source, "--out", str(tmp_path / "tokens")]
    corpus_pipeline.main(arguments)
    expected_lines = [
        "first: 4 documents",
        "second: 2 documents",
        "token_output: 2 documents",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(arguments)
    assert filters[1] == ["first", "second"]
