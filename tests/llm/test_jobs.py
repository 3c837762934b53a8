"""Job tests on generated, edge-case and empty tables, checked against reference SQL if available."""

import pytest

from tests.comparison import assert_matches_sql, collect_rows
from tillhouse.llm import jobs
from tillhouse.plain_sql import load_sql

EXPECTED_COLUMNS = {
    jobs.identify_languages: "doc_id held_out lang_pred score rejected",
    jobs.mix_sources: "doc_id size source_size target taken source repeats",
    jobs.encode_tokens: "doc_id start n_tokens ids_crc32",
    jobs.dedup_substrings: "doc_id n_words n_removed kept_sha256",
    jobs.nearest_neighbours: "query_id rank vec_id score",
    jobs.archive_pages: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.score_toxicity: "doc_id held_out score predicted",
    jobs.dedup_repeats: "doc_id n_bytes n_removed n_spans kept_sha256",
    jobs.find_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    jobs.group_near_copies: "doc_id fingerprint component_id",
}
JOBS_WITH_SQL = [jobs.dedup_substrings, jobs.archive_pages, jobs.find_contamination]


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_empty_input_returns_no_rows(spark, job, empty_corpus):
    result_df = job(spark, empty_corpus)
    assert (result_df.columns, result_df.collect()) == (
        EXPECTED_COLUMNS[job].split(),
        [],
    )


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.score_toxicity])
def test_classifiers_score_every_edge_case_row(spark, job, odd_corpus):
    result_df = job(spark, odd_corpus)
    scored_df = result_df.filter("score BETWEEN 0 AND 1 AND held_out IS NOT NULL")
    docs = jobs.read_table(spark, odd_corpus, "documents")
    assert collect_rows(scored_df, "doc_id") == collect_rows(docs, "doc_id")


@pytest.mark.parametrize("folder", ["corpus_folder", "odd_corpus"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, job, folder, request):
    if folder == "odd_corpus":
        request.getfixturevalue("at_scale")
    folder = request.getfixturevalue(folder)
    assert_matches_sql(
        job(spark, folder), load_sql("tillhouse.llm", job.__name__), folder
    )
