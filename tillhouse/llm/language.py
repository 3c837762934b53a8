"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalised TF-IDF vector of hashed letter 1- to 3-grams. Each language
has several centroids, fitted by spherical k-means, so that its registers and scripts need not
resemble each other. A text that is too far from its nearest centroid is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.parameters import load_parameters, save_parameters
from tillhouse.llm.stages import stored
from tillhouse.llm.tasks import map_partition_rows, make_scalar_udf
from tillhouse.sources.scratch import scratch_scope

UNDETERMINED = "und"

# The model is broadcast; each language adds 1 MB at four centroids per language.
MAX_LANGUAGES = 500

_NUM_FEATURES = 1 << 16
_SLICE_LETTERS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_K_MEANS_ITERATIONS = 8

# Similarity grows with the distinct n-gram count, so it is calibrated per log2 size class.
_SIZE_CLASSES = np.arange(17)

SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase letter, or to a space if it is not a letter."""
    lowercased = (
        c.lower()[0] if c.isalpha() else " "
        for c in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(map(ord, lowercased), np.uint32)


def gram_counts(text: str | None) -> SparseVector:
    """Count the hashed n-grams of the whole text. The result is empty if it has no letters."""
    padded, total_counts = f" {text or ''}  ", None
    for start in range(0, len(padded) - 2, _SLICE_LETTERS):
        chunk = padded[start : start + _SLICE_LETTERS + 2].encode(
            "utf-32-le", "surrogatepass"
        )
        letters = _build_lowercase_table()[np.frombuffer(chunk, np.uint32)]
        is_letter = letters != _SPACE
        unigrams = letters[:-2] * _HASH_MULTIPLIER
        bigrams = (unigrams ^ letters[1:-1]) * _HASH_MULTIPLIER
        trigrams = (bigrams ^ letters[2:]) * _HASH_MULTIPLIER
        first_mask = is_letter[:-2]
        second_mask = is_letter[1:-1]
        features = (
            np.concatenate(
                [
                    unigrams[first_mask],
                    bigrams[first_mask | second_mask],
                    trigrams[second_mask],
                ]
            )
            >> 16
        )
        if len(padded) - 2 <= _SLICE_LETTERS:
            return np.unique(features, return_counts=True)
        counts = np.bincount(features, minlength=_NUM_FEATURES)
        total_counts = counts if total_counts is None else total_counts + counts
    return np.flatnonzero(total_counts), total_counts[total_counts > 0]


def _compute_tfidf_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(
    vectors: Sequence[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array([weights @ centroids[features] for features, weights in vectors])


def _spherical_k_means(vectors: Sequence[SparseVector], count: int) -> np.ndarray:
    """Return up to ``count`` unit centroids as columns, initialised by round-robin assignment."""
    assignments = np.arange(len(vectors)) % count
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((count, _NUM_FEATURES), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


def _median_similarity_by_size(
    vectors: Sequence[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    """Compute a language's median nearest-centroid similarity for each size class."""
    best_scores = _cosine_similarities(vectors, centroids).max(axis=1)
    classes = np.round(np.log2([len(features) for features, _ in vectors]))
    seen_classes = np.unique(classes)
    medians = np.interp(
        _SIZE_CLASSES,
        seen_classes,
        [np.median(best_scores[classes == size]) for size in seen_classes],
    )
    # Below the smallest example, similarity scales with the square root of the n-gram count.
    return medians * 2 ** (np.minimum(_SIZE_CLASSES - seen_classes[0], 0) / 2)


def _fit_languages(
    rows: Iterator[tuple], idf: np.ndarray, count: int
) -> Iterator[tuple]:
    for language, examples in groupby(rows, itemgetter(0)):
        vectors = [
            _compute_tfidf_vector(np.array(f), np.array(n), idf) for _, f, n in examples
        ]
        centroids = _spherical_k_means(vectors, count)
        yield language, centroids.tobytes(), _median_similarity_by_size(
            vectors, centroids
        )


def _sample_per_language(labelled: DataFrame, most: int) -> DataFrame:
    """Sample up to ``most`` distinct texts per language, ranked by the text hash ``draw``."""
    valid_docs = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    valid_docs = valid_docs.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample during the scan, so that no task has to rank all texts of a language.
    fractions = (
        F.lit(value)
        for lang, n_texts in lang_counts
        for value in (lang, 1.5 * most / n_texts)
    )
    fraction = F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = valid_docs.filter(F.col("draw") <= fraction).distinct()
    return sampled.withColumn("rank", rank).filter(F.col("rank") <= most)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Each entry of ``languages`` has a column in ``centroids`` and a row in ``usual``, which holds
    the median similarity per size class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    usual: Sequence[Sequence[float]]
    least_share: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        most_examples: int = 1_000,
        centroids_per_language: int = 4,
        min_similarity_ratio: float = 0.4,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, using up to ``most_examples`` rows per language.

        Rows with a null language or no letters are ignored, and duplicates count once. A text is
        rejected if its similarity is below ``min_similarity_ratio`` times the median for texts of
        its size in the nearest language. A model with no examples labels every text undetermined.
        """
        count_ngrams = make_scalar_udf(
            labelled.sparkSession,
            gram_counts,
            "features array<long>, counts array<long>",
        )
        with scratch_scope():
            sample = _sample_per_language(labelled, most_examples)
            ngrams = stored(
                sample.select(
                    "lang", "draw", count_ngrams(F.col("text")).alias("grams")
                )
            )
            doc_counts = (
                ngrams.select(F.explode("grams.features"))
                .groupBy("col")
                .count()
                .toArrow()
            )
            doc_freq = np.zeros(_NUM_FEATURES)
            doc_freq[doc_counts["col"].to_numpy()] = doc_counts["count"].to_numpy()
            idf = (1 + np.log((1 + ngrams.count()) / (1 + doc_freq))).astype(np.float32)

            by_language = ngrams.repartition("lang").sortWithinPartitions(
                "lang", "draw"
            )
            fitted = map_partition_rows(
                by_language.select("lang", "grams.*"),
                partial(_fit_languages, idf=idf, count=centroids_per_language),
                "lang string, centroids binary, usual array<double>",
            ).collect()

        blocks = [np.empty((_NUM_FEATURES, 0), np.float32)]
        languages = []
        medians = []
        for row in sorted(fitted):
            blocks.append(
                np.frombuffer(row.centroids, np.float32).reshape(_NUM_FEATURES, -1)
            )
            languages += [row.lang] * blocks[-1].shape[1]
            medians += [row.usual] * blocks[-1].shape[1]
        return cls(idf, np.hstack(blocks), languages, medians, min_similarity_ratio)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a dedicated folder; :meth:`load` restores it for unlabelled corpora."""
        save_parameters(spark, folder, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        params = load_parameters(spark, folder)
        native_values = (
            params[name].tolist() for name in ("languages", "usual", "least_share")
        )
        return cls(params["idf"], params["centroids"], *native_values)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected.

        A text that is null or has no letters is undetermined and rejected, with score 0. Ties go
        to the language whose name sorts first.
        """
        features, counts = gram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        (similarities,) = _cosine_similarities(
            [_compute_tfidf_vector(features, counts, self.idf)], self.centroids
        )
        best_index = int(similarities.argmax())
        median_score = np.interp(
            np.log2(len(features)), _SIZE_CLASSES, self.usual[best_index]
        )
        score = min(float(similarities[best_index]), 1.0)
        return (
            self.languages[best_index],
            score,
            bool(score < self.least_share * median_score),
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Apply :meth:`classify`, returning a ``lang_pred``, ``score``, ``rejected`` struct."""
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, rejected boolean"
        return make_scalar_udf(
            spark, lambda value: broadcast_model.value.classify(value), schema
        )(text)


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter ``docs`` to the rows whose text is in one of the model's languages."""
    return docs.filter(~model.prediction(docs.sparkSession, F.col("text"))["rejected"])
