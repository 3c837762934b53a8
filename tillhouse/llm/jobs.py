"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html). Jobs report large outputs as digests, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import warc
from tillhouse.llm.decontamination import ContaminationDetector
from tillhouse.llm.documents import fold
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.mixing import SourceMixer
from tillhouse.llm.neighbours import VectorIndex, filter_valid_vectors
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import NearDuplicateGroups
from tillhouse.llm.substrings import remove_repeated_words
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.sources.feeds import table_path
from tillhouse.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the labelled documents, excluding the 20% holdout set."""
    return LanguageModel.fit(docs.filter(fold(5) != 0))


def build_mix_plan(mixer: SourceMixer) -> DataFrame:
    """Plan a mix of 1.5x the total word count with cyclic weights, using no document over twice."""
    weights = mixer.cyclic_weights(SOURCE_WEIGHTS)
    return mixer.plan(mixer.targets(weights, budget_share=1.5, most_repeats=2))


def compute_token_digests(
    docs: DataFrame, out: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files to ``out`` (default: scratch space), read them back and return digests."""
    spark = docs.sparkSession
    out = out or scratch_folder(spark, "tokens").uri
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, out, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    tokens = read_tokens(spark, out)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the ids are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    prediction = (
        train_language_model(docs).prediction(spark, F.col("text")).alias("found")
    )
    held_out = fold(5).eqNullSafe(0).alias("held_out")
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", "found.*"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    plan = build_mix_plan(SourceMixer(read_table(spark, folder, "documents")))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write bit-packed token files and return each document's offset, length and checksum."""
    return compute_token_digests(read_table(spark, folder, "documents"))


def dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and return per-document statistics."""
    deduped = remove_repeated_words(
        read_table(spark, folder, "documents"), min_words=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = filter_valid_vectors(read_table(spark, folder, "embeddings"))
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def archive_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write WARC files to ``out`` (default: scratch space) and list the records read back."""
    out = out or scratch_folder(spark, "archives").uri
    warc.write_archives(read_table(spark, folder, "pages"), out)
    records = warc.read_records(warc.list_written_archives(spark, out))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = ToxicityModel.fit(docs, labels.filter(fold(3) != 1))
    score = model.assessment(spark, F.col("text"))["score"].alias("score")
    scored = docs.select("doc_id", fold(3).eqNullSafe(1).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def dedup_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and return per-document statistics."""
    deduped = remove_repeats(read_table(spark, folder, "documents"), min_bytes=100)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return (
        ContaminationDetector(docs, benchmark)
        .report()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            "contaminated",
        )
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return NearDuplicateGroups(read_table(spark, folder, "documents")).components()
