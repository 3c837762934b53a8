"""Corpus storage as bit-packed token IDs, using the minimum bit width for the vocabulary.

A folder contains shard files and a manifest that records each shard's position in the global token
stream. All numbers in a shard are little-endian::

    blocks         up to 65,536 token IDs each, packed LSB first and padded to a byte boundary
    block offsets  uint64: start offset of each block, then the end offset of the last block
    documents      int64 doc_id, uint8 has_id, uint64 end offset in tokens
    trailer        uint64 blocks, uint64 documents, uint32 tokens per block, uint8 bits, "TOKBITS1"
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import shards
from tillhouse.llm.documents import DOC_KEY, build_key_columns
from tillhouse.llm.encoding import shared_encoder
from tillhouse.llm.tasks import Batches, map_column_batches, map_partition_rows
from tillhouse.operators.ordered import (
    WindowFrame,
    running_sum,
    with_running_aggregates,
)

TOKENS_PER_BLOCK = 1 << 16

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<QQIB8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u8")])

Document = tuple[int | None, np.ndarray]


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack token IDs contiguously, using the lowest ``bit_width`` bits of each."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit {bit_width} bits")
    id_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(id_bits[:, :bit_width], bitorder="little").tobytes()


def unpack(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Decode ``count`` token IDs encoded by :func:`pack`.

    Eight IDs occupy exactly ``bit_width`` bytes, so every eighth ID has the same bit shift.
    """
    n_groups = -(-count // 8)
    data = data.ljust((n_groups + 1) * bit_width + 8, b"\0")
    ids = np.empty((n_groups, 8), "<u4")
    for pos in range(8):
        first_byte, shift = divmod(pos * bit_width, 8)
        words = np.ndarray(n_groups, "<u8", data, first_byte, (bit_width,))
        ids[:, pos] = (words >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()[:count]


def write_shard(
    out: pa.NativeFile, documents: Iterable[Document], bit_width: int, most_ids: int
) -> tuple[int, int]:
    """Write documents until ``most_ids`` tokens are reached. Return document and token counts."""
    index = []
    offsets = [0]
    pending = [np.empty(0, np.uint32)]
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), TOKENS_PER_BLOCK):
            offsets.append(
                offsets[-1]
                + out.write(pack(ids[start : start + TOKENS_PER_BLOCK], bit_width))
            )

    for doc_id, ids in documents:
        pending.append(ids)
        n_tokens += len(ids)
        index.append((doc_id or 0, doc_id is not None, n_tokens))
        if n_tokens >= len(offsets) * TOKENS_PER_BLOCK:
            ids = np.concatenate(pending)
            aligned_end = len(ids) - n_tokens % TOKENS_PER_BLOCK
            write_blocks(ids[:aligned_end])
            pending = [ids[aligned_end:]]
        if n_tokens >= most_ids:
            break
    write_blocks(np.concatenate(pending))
    out.write(
        np.array(offsets, "<u8").tobytes() + np.array(index, _DOCUMENT_DTYPE).tobytes()
    )
    out.write(
        _TRAILER.pack(len(offsets) - 1, len(index), TOKENS_PER_BLOCK, bit_width, _MAGIC)
    )
    return len(index), n_tokens


class ShardReader:
    """Random-access reader for an open shard file. Blocks are read on demand."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        trailer = (
            file.read_at(_TRAILER.size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut short")
        n_blocks, n_docs, self._block_ids, self.bits, _ = _TRAILER.unpack(trailer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_docs
        index = file.read_at(index_size, trailer_offset - index_size)
        self._file = file
        self._offsets = np.frombuffer(index, "<u8", n_blocks + 1).tolist()
        self._documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_docs, 8 * (n_blocks + 1)
        )
        self._last_read: tuple[int, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self._documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, with offsets relative to this shard."""
        block_size = self._block_ids
        chunks = [
            self._block(i)[max(start - i * block_size, 0) : end - i * block_size]
            for i in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate(chunks) if chunks else np.empty(0, "<u4")

    def document(self, index: int) -> tuple[int | None, int, np.ndarray]:
        """Return the ID, start offset and token IDs of the document at ``index`` in this shard."""
        doc_id, has_id, end = self._documents[index].tolist()
        start = int(self._documents["end"][index - 1]) if index else 0
        return doc_id if has_id else None, start, self.ids(start, end)

    def _block(self, index: int) -> np.ndarray:
        if self._last_read is None or self._last_read[0] != index:
            start, end = self._offsets[index : index + 2]
            count = min(
                self._block_ids,
                int(self._documents["end"][-1]) - index * self._block_ids,
            )
            data = self._file.read_at(end - start, start)
            self._last_read = index, unpack(data, self.bits, count)
        return self._last_read[1]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    shard_ids: int = 1 << 26,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the tokens by ascending ``doc_id``.

    Null text is treated as empty. Null IDs sort last, ties are ordered deterministically, and
    duplicate rows are preserved. ``by_word`` is faster but requires a tokenizer that discards
    whitespace. A shard is closed after the document that brings it to ``shard_ids`` tokens.
    """
    spark = docs.sparkSession
    folder = shards.prepare_folder(spark, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = max(
        shared_encoder(definition, by_word, folder).largest_id, eos_id, 1
    ).bit_length()
    tokenizer_broadcast = spark.sparkContext.broadcast(definition)

    def encode_documents(batches: Batches) -> Iterator[Document]:
        eos = np.array([eos_id], np.uint32)
        for batch in batches:
            encoder = shared_encoder(tokenizer_broadcast.value, by_word, folder)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield doc_id, np.concatenate([ids, eos])

    def write_partition(batches: Batches) -> Iterator[Iterable]:
        documents = encode_documents(batches)
        for shard_index, first in enumerate(documents):
            name = shards.make_shard_name(shard_index, ".tokens")
            with shards.create(f"{folder}/{name}") as out:
                n_docs, n_ids = write_shard(
                    out, chain([first], documents), bit_width, shard_ids
                )
            yield [name], [n_docs], [n_ids]

    sorted_docs = (
        docs.select("doc_id", "text", *build_key_columns())
        .orderBy(*DOC_KEY)
        .select("doc_id", "text")
    )
    files = map_column_batches(
        sorted_docs, write_partition, "name string, n_docs long, n_ids long"
    )
    shards.commit_manifest(files, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``path``, ``n_docs``, ``n_ids`` and global token offset ``start``."""
    files = shards.read_manifest(spark, folder)
    with_offsets = with_running_aggregates(
        files, [], ["path"], start=running_sum("n_ids", WindowFrame.BEFORE)
    )
    return with_offsets.fillna(0, ["start"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, readable with ``numpy.frombuffer``.
    """

    def read_shards(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, shard_offset in files:
            with shards.open_for_seeking(path) as file:
                shard = ShardReader(file)
                for doc_id, start, ids in map(shard.document, range(len(shard))):
                    yield doc_id, shard_offset + start, len(ids), ids.tobytes()

    files = shards.repartition_work(list_shards(spark, folder).select("path", "start"))
    return map_partition_rows(
        files, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
