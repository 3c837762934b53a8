"""Tests for language identification, covering held-out accuracy and rejection."""

import random

import numpy as np
import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import make_df, generate_edge_case_documents, generate_text
from tillhouse.llm import jobs, language
from tillhouse.llm.language import LanguageModel, filter_known_languages, gram_counts


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_df(spark, generate_edge_case_documents()))


def test_held_out_documents_are_classified_correctly_and_accepted(spark, corpus_folder):
    docs = jobs.read_table(spark, corpus_folder, "documents")
    held_out_df = (
        jobs.identify_languages(spark, corpus_folder)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    outcomes = collect_rows(held_out_df.selectExpr("lang = lang_pred AND NOT rejected"))
    assert outcomes.total() > 150 and outcomes[True,] >= 0.98 * outcomes.total()


@pytest.mark.parametrize("lang", ["aa", "bb", "cc"])
@pytest.mark.parametrize("words", [2, 30, 5_000])
def test_known_language_is_accepted_at_any_length(model, lang, words):
    predicted_lang, score, rejected = model.classify(
        generate_text(random.Random(9), words, lang).upper()
    )
    assert (predicted_lang, rejected) == (lang, False) and 0 < score <= 1


@pytest.mark.parametrize(
    "text", ["αυτό είναι ένα κείμενο στα ελληνικά", "这是一段中文", "qxj wjq " * 9]
)
def test_unknown_language_is_rejected_but_still_gets_a_prediction(model, text):
    predicted_lang, _, rejected = model.classify(text)
    assert rejected and predicted_lang in model.languages


@pytest.mark.parametrize("text", [None, "", " \n", "12,5 % -- 😀"])
def test_text_without_letters_is_undetermined(model, text):
    assert model.classify(text) == ("und", 0.0, True)


def test_supports_language_with_two_scripts(spark):
    rng = random.Random(1)
    labels = {"aa": "both", "cc": "both", "bb": "other"}
    rows = [
        (n, generate_text(rng, 40, lang), labels[lang])
        for n, lang in enumerate([*labels] * 30)
    ]
    model = LanguageModel.fit(make_df(spark, rows), most_examples=20)
    for lang, label in labels.items():
        predicted_lang, score, _ = model.classify(generate_text(rng, 200, lang))
        assert predicted_lang == label and score > 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = make_df(
        spark, [(n, generate_text(random.Random(n), 20)) for n in range(40)]
    ).selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'secret', 'aa') AS lang"
    )
    assert set(jobs.train_language_model(docs).languages) == {"aa"}


def test_model_trained_without_labels_predicts_undetermined(spark):
    assert (
        LanguageModel.fit(make_df(spark, [(1, "some text")])).classify("some")[0]
        == "und"
    )


def test_filter_returns_accepted_rows_unchanged(spark, model):
    docs = make_df(
        spark,
        [(1, "kalo mine suta"), (1, "kalo mine suta"), (2, None), (None, "λόγος")],
    )
    assert collect_rows(filter_known_languages(docs, model)) == collect_rows(
        docs.filter("doc_id = 1")
    )


def test_ngram_counts_are_independent_of_slice_size(monkeypatch):
    text = generate_text(random.Random(1), 500, "bb")
    expected_counts = gram_counts(text)
    monkeypatch.setattr(language, "_SLICE_LETTERS", 97)
    assert all(map(np.array_equal, gram_counts(text), expected_counts))


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    model_dir = str(tmp_path / "languages")
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, model_dir)
    model.save(spark, model_dir)
    loaded = LanguageModel.load(spark, model_dir)
    texts = [row[1] for row in generate_edge_case_documents(seed=5)]
    assert list(map(loaded.classify, texts)) == list(map(model.classify, texts))
    with pytest.raises(FileExistsError):
        model.save(spark, model_dir)
