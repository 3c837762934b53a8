"""Tests for the clause grammar and learning insults from labels. All abusive text is synthetic."""

import random

import pytest

from tests.comparison import collect_rows
from tests.llm.corpora import LABELS_SCHEMA, make_df, generate_text
from tillhouse.llm import jobs
from tillhouse.llm.toxicity import ToxicityModel


@pytest.mark.parametrize(
    "text, weight",
    [
        ("What an idiot", 1),
        ("What an utter idiot", 1.5),
        ("You are an IDIOT", 3),
        ("You’re a complete idiot", 4.5),
        ("You are not an idiot", 0.3),
        ("The paper said you are an idiot", 0.6),
        ('The word "idiot" is rude', 0.2),
        ("I will find and hurt you", 4),
        ("Go kill yourself", 4),
        ("I would never hurt you", 0.4),
        ("It is not late but you are an idiot", 3),
        ("Not now. Idiot", 1),
        ("I'm not kidding, you idiot", 3),
        ("Don't worry, I'll kill you", 4),
        ("I would never, ever hurt you", 0.4),
        ("You are, frankly, an idiot", 3),
        ("I said you are an idiot", 3),
        ('The note read "Go away. You are an idiot."', 0.6),
        ('"Good morning." You are an idiot', 3),
        ('It is a 5" disk. You are an idiot', 3),
        ('An open " mark.\nYou are an idiot, "friend"', 3),
        ("This will kill the process", 0),
        ("Did the fall hurt you", 0),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weight):
    _, clauses = ToxicityModel().parse(text)
    assert sum(clause.weight for clause in clauses) == pytest.approx(weight)


def test_toxicity_score_depends_on_context():
    model = ToxicityModel()
    benign_texts = [
        None,
        "",
        "You are not an idiot.",
        "Nobody said you are stupid.",
        "fine " * 50_000,
    ]
    assert all(0 < model.assess(text)[0] < 0.3 for text in benign_texts)
    assert all(
        model.assess(text)[0] > 0.9 for text in ["You are an idiot.", "We'll kill you!"]
    )


def test_fit_learns_insult_stems_and_adds_them_to_grammar(spark):
    rng = random.Random(1)

    def make_text(is_toxic):
        insults = [f"zorg{generate_text(rng, 1)}" for _ in range(3 * is_toxic)]
        return ". ".join([generate_text(rng, 100), *insults])

    labels = [(n, int(n % 6 == 0)) for n in range(240)]
    docs_df = make_df(spark, [(n, make_text(is_toxic)) for n, is_toxic in labels])
    model = ToxicityModel.fit(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), most_examples=150
    )
    assert list(model.insults) == ["zorg"]
    assert (
        model.assess(make_text(True))[0] > 0.9
        and model.assess(make_text(False))[0] < 0.1
    )
    assert model.assess("You are a zorgling")[0] > 0.9
    assert model.assess("You are not a zorgling")[0] < 0.3


def test_held_out_recall_and_precision_meet_thresholds(spark, corpus_folder):
    labels_df = jobs.read_table(spark, corpus_folder, "labels")
    scored_df = (
        jobs.score_toxicity(spark, corpus_folder)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    confusion_matrix = collect_rows(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("insults", [{}, {"zorg": 1.0, "грум$": 0.75}])
def test_model_save_load_round_trip(spark, tmp_path, insults):
    model = ToxicityModel(insults, (-3.5, 5.0, 2.25))
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert loaded == model and loaded.assess("You грум") == model.assess("You грум")
