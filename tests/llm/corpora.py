"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_hash doc_order content words size score print repeats found start count".split()

_SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ver zü heit pf ach ä".split(),
    "cc": "при ве тов ско ло жи ны да".split(),
}


def table(schema: pa.Schema, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table(schema, rows))
        .withColumns(extra_columns)
        .repartition(3)
    )


def write_input_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(table(schema, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str) -> str:
    words = text.split()
    words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_documents(seed: int = 0) -> list[tuple]:
    """Generate document rows that cover edge cases.

    Includes exact and near duplicates, shared passages, periodic and empty texts, and null and
    duplicate IDs.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400, "bb")
    texts = [
        (generate_text(rng, rng.randint(1, 120), lang), lang)
        for lang in [*_SYLLABLES] * 8
    ]
    texts += [
        (f"{generate_text(rng, n % 9)} {passage}\n{generate_text(rng, n % 5)}", "aa")
        for n in range(25)
    ]
    texts += [(original, "bb")] * 6 + [
        (mutate_text(rng, original), "bb") for _ in range(12)
    ]
    texts += [(passage.replace(" ", " \t\r\n\x0b\x0c"), "aa"), (passage.upper(), "aa")]
    texts += [
        (f"{(repeated_text := generate_text(rng, 50, 'cc'))} и {repeated_text}", "cc")
    ]
    periodic_texts = ("a" * 700, "ab " * 200, "\0" * 150, "é\xa0😀 " * 45)
    texts += [
        (text, None) for text in (None, "", " \n ", "x", "12 345 !", *periodic_texts)
    ]
    rng.shuffle(texts)
    sources = ["web"] * 4 + ["Books", "code", "ünï", "", None]
    rows = [(3 * n - 20, *text, rng.choice(sources)) for n, text in enumerate(texts)]
    duplicate_row_text = generate_text(rng, 70)
    return rows + [
        *[(1000, duplicate_row_text, "aa", "web")] * 2,
        (1000, generate_text(rng, 70), "aa", "web"),
        (None, passage, "aa", "code"),
        (None, generate_text(rng, 40), "aa", None),
        (None, None, None, None),
    ]
