"""Toxicity scoring based on matching clauses against a weighted pattern grammar.

A lexicon maps words to classes, and :mod:`tillhouse.llm.transducers` scores each clause's class
sequence. The function words are English. Additional insults are learned from labelled texts, as
words or stems in any language. The labels are then used to calibrate clause weights into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.parameters import load_parameters, save_parameters
from tillhouse.llm.stages import stored
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.llm.transducers import Symbol, find_attacks
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import scratch_scope

# Built-in English vocabulary for each word class.
_WORDS_BY_SYMBOL = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons "
    "scumbag stupid",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter",
    Symbol.HARM: "attack hang hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENT: "going gonna i'd i'll let's shall should wanna want we'll will would",
    Symbol.PERSON: "he he's her him she she's them they they're you you're your",
    Symbol.REFLEXIVE: "yourself yourselves",
    Symbol.NEGATOR: "ain't aren't can't cannot didn't doesn't don't isn't never nobody nor not "
    "wasn't weren't won't wouldn't",
    Symbol.REPORTER: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” « »',
    Symbol.SPEAKER: "i i've we we've",
    Symbol.COMMA: ",",
}
_BASE_LEXICON = {
    word: (symbol, 1.0)
    for symbol, words in _WORDS_BY_SYMBOL.items()
    for word in words.split()
}
_DEFAULT_ENTRY = (Symbol.WORD, 1.0)
_TRIGGERS = frozenset({Symbol.INSULT, Symbol.HARM})

_CLAUSE = re.compile(r"[^.!?;]+")
_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|["“”«»,]""")
_QUOTE = re.compile('["“”«»]')
_CONTRAST = re.compile(r"\bbut\b")

# A stem that ends with this marker matches only the whole word.
_END_MARKER = "$"
_STEM_LENGTHS = range(3, 17)
_MAX_STEMS = 5_000
_MAX_STEM_COUNT_PER_TEXT = 4
_LEAST_RATIO, _CERTAIN_RATIO = 10, 30
_MOST_KNOWN_WORDS = 500_000

# Prior for the intercept and the two feature coefficients; the default without label evidence.
_PRIOR = (-4.0, 6.0, 3.0)
_PRIOR_STRENGTH = 0.05


def _extract_stems(word: str) -> list[str]:
    terminated = word + _END_MARKER
    return [
        terminated[:length] for length in _STEM_LENGTHS[: max(len(terminated) - 2, 0)]
    ]


def _folded(text: str | None) -> str:
    return (text or "").lower().replace("’", "'")


def _split_clauses(text: str | None) -> Iterator[tuple[str, bool]]:
    """Yield each clause and whether it starts inside a quotation that closes on the same line."""
    for line in _CONTRAST.sub(";", _folded(text)).split("\n"):
        quotes_seen = 0
        n_quotes = len(_QUOTE.findall(line))
        for clause in _CLAUSE.findall(line):
            yield clause, quotes_seen % 2 == 1 and quotes_seen < n_quotes
            if quotes_seen < n_quotes:
                quotes_seen += len(_QUOTE.findall(clause))


class _Lexicon(dict):
    """Mapping from word to (class, weight), computed on first lookup and cached."""

    def __init__(self, insults: Mapping[str, float]):
        self._insults = insults
        self._beginnings = {stem[: _STEM_LENGTHS.start] for stem in insults}

    def __missing__(self, word: str) -> tuple[Symbol, float]:
        if len(self) >= _MOST_KNOWN_WORDS:
            self.clear()
        entry = _BASE_LEXICON.get(word, _DEFAULT_ENTRY)
        if (
            entry is _DEFAULT_ENTRY
            and (word + _END_MARKER)[: _STEM_LENGTHS.start] in self._beginnings
        ):
            weight = max(self._insults.get(stem, 0.0) for stem in _extract_stems(word))
            entry = (Symbol.INSULT, weight) if weight else _DEFAULT_ENTRY
        self[word] = entry
        return entry


class Clause(NamedTuple):
    """A matched clause: its lowercased text, total weight, and the weight that targets a person."""

    text: str
    weight: float
    aimed: float


@dataclass
class ToxicityModel:
    """Toxicity scorer with learned insult stems and calibration. Defaults to the base grammar."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _PRIOR

    def __post_init__(self):
        self._lexicon = _Lexicon(self.insults)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, most_examples: int = 4_000
    ) -> ToxicityModel:
        """Fit a model on at most ``most_examples`` document IDs per ``toxic`` label (0 or 1).

        Labels with a null ID, a null value or no matching document are ignored. An ID with both
        labels is treated as toxic, and duplicate texts count once.
        """
        spark = docs.sparkSession
        with scratch_scope():
            examples = stored(_build_training_set(docs, labels, most_examples))
            uncalibrated = cls(_learn_insults(examples))
            features = make_scalar_udf(spark, uncalibrated.features, "array<double>")(
                F.col("text")
            )
            rows = sorted(examples.select(features, "toxic").collect())
        x = np.array([row[0] for row in rows]).reshape(-1, len(_PRIOR))
        return cls(
            uncalibrated.insults,
            _fit_calibration(x, np.array([row[1] for row in rows])),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a dedicated folder for reuse on unlabelled corpora via :meth:`load`."""
        stems = list(self.insults)
        weights = list(self.insults.values())
        save_parameters(
            spark, folder, stems=stems, weights=weights, coefficients=self.coefficients
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        params = {
            name: array.tolist()
            for name, array in load_parameters(spark, folder).items()
        }
        return cls(
            dict(zip(params["stems"], params["weights"])), tuple(params["coefficients"])
        )

    def parse(self, text: str | None) -> tuple[int, list[Clause]]:
        """Return the total word count and the clauses that match the grammar."""
        n_words, clauses = 0, []
        for clause, is_quoted in _split_clauses(text):
            symbols = list(map(self._lexicon.__getitem__, _TOKEN.findall(clause)))
            n_words += len(symbols) - clause.count(",")
            if any(symbol in _TRIGGERS for symbol, _ in set(symbols)):
                attacks = list(
                    find_attacks(
                        [(Symbol.QUOTE, 1.0), *symbols] if is_quoted else symbols
                    )
                )
                targeted = sum(
                    weight for kind, weight in attacks if kind is Symbol.AIMED
                )
                if attacks:
                    clauses.append(
                        Clause(
                            clause.strip(), sum(w for _, w in attacks), float(targeted)
                        )
                    )
        return n_words, clauses

    def features(self, text: str | None) -> list[float]:
        return _extract_features(*self.parse(text))

    def assess(self, text: str | None) -> tuple[float, list[Clause]]:
        """Return the probability that the text is toxic, along with its matched clauses.

        Null or empty text gets the same score as any text with no matches.
        """
        n_words, clauses = self.parse(text)
        logit = sum(
            a * b
            for a, b in zip(self.coefficients, _extract_features(n_words, clauses))
        )
        return (1 + math.tanh(logit / 2)) / 2, clauses

    def assessment(self, spark: SparkSession, text: Column) -> Column:
        """Apply :meth:`assess` to a column, returning a struct of ``score`` and ``clauses``."""
        schema = "score double, clauses array<struct<text: string, weight: double, aimed: double>>"
        return make_scalar_udf(spark, self.assess, schema)(text)


def _extract_features(n_words: int, clauses: list[Clause]) -> list[float]:
    """Return a bias term and log1p of the weight per 100 words and of the max targeted weight."""
    density = 100 * sum(clause.weight for clause in clauses) / (n_words + 100)
    return [
        1.0,
        math.log1p(density),
        math.log1p(max((c.aimed for c in clauses), default=0)),
    ]


def _build_training_set(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = union_by_name(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated.select("text", "toxic").distinct()


def _count_stems(text: str | None) -> list[tuple[str, int]]:
    """Count the stems in a text, capping each count to limit the influence of repeated lines.

    The empty stem is counted once per text.
    """
    counts = Counter(
        stem for word in _TOKEN.findall(_folded(text)) for stem in _extract_stems(word)
    )
    return [
        ("", 1),
        *(
            (stem, min(count, _MAX_STEM_COUNT_PER_TEXT))
            for stem, count in counts.items()
        ),
    ]


def _rank_toxic_stems(examples: DataFrame) -> Iterator[tuple[str, float]]:
    """Yield (stem, frequency ratio) for stems that are clearly overrepresented in toxic texts.

    Stems with the strongest evidence come first.
    """
    count_stems_udf = make_scalar_udf(
        examples.sparkSession, _count_stems, "array<struct<stem: string, n: long>>"
    )
    counts = stored(
        examples.select("toxic", F.inline(count_stems_udf(F.col("text"))))
        .groupBy("stem")
        .agg(
            F.sum("toxic").alias("toxic_texts"),
            F.sum(F.expr("n * toxic")).alias("in_toxic"),
            F.sum(F.expr("n * (1 - toxic)")).alias("in_clean"),
        )
        .filter("toxic_texts > 1")
    )
    class_totals = counts.filter("stem = ''").first()
    if class_totals is None:
        return
    # Be conservative: divide a low estimate of the toxic count by a high one of the clean count.
    odds = F.expr("(in_toxic - 1.5 * sqrt(in_toxic)) / (in_clean + 1)")
    ratio = odds * class_totals.in_clean / class_totals.in_toxic
    candidates = counts.withColumn("ratio", ratio).filter(
        F.col("ratio") >= _LEAST_RATIO
    )
    ranked = candidates.orderBy(
        F.desc(F.col("in_toxic") * F.log("ratio")), F.desc("stem")
    )
    yield from ranked.select("stem", "ratio").take(_MAX_STEMS)


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Learn insult weights by stem. If a stem is a prefix of another, keep the higher ranked."""
    insults, covered_prefixes = {}, set()
    for stem, ratio in _rank_toxic_stems(examples):
        prefixes = {stem[:length] for length in range(len(stem))}
        if stem not in covered_prefixes and prefixes.isdisjoint(insults):
            insults[stem] = min(math.log(ratio, _CERTAIN_RATIO), 1.0)
            covered_prefixes |= prefixes
    return insults


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior.

    Class weights are balanced, so the result does not depend on each class's sampling rate.
    """
    if len(set(labels)) < 2:
        return _PRIOR
    coefficients = np.array(_PRIOR)
    weighted_features = features.T * len(labels) / 2 / np.bincount(labels)[labels]
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = weighted_features @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (weighted_features * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR)), gradient
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
