"""Row keys for a corpus in which ``doc_id`` may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows with the same key have the same id and text, and are interchangeable.
DOC_KEY = ["doc_order", "row_hash"]

MAX_DOC_ORDER = 2**63 - 1


def doc_order() -> Column:
    """Return ``doc_id`` as a non-null join and sort key. Null ids sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ORDER))


def build_key_columns(*extra_cols: str) -> list[Column]:
    """Build the :data:`DOC_KEY` columns, including any ``extra_cols`` in the row hash."""
    return [
        doc_order().alias("doc_order"),
        F.xxhash64("doc_id", "text", *extra_cols).alias("row_hash"),
    ]


def encode_utf8(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name), F.lit("")).cast("binary")


def pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*build_key_columns(*extra_cols), F.struct("*").alias("row"))


def fold(count: int) -> Column:
    """Assign each id to a deterministic fold in ``[0, count)`` for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % count
