"""Round-trip tests for token files, using the tokenizer's own output as the reference."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_df, generate_edge_case_documents, generate_text
from tillhouse.llm import encoding
from tillhouse.llm.token_files import (
    TOKENS_PER_BLOCK,
    ShardReader,
    list_shards,
    pack,
    read_tokens,
    unpack,
    write_shard,
    write_tokens,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = get_tokenizer_path(BY_WORD).read_text(encoding="utf-8")
    return encoding.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_for_every_bit_width(bits):
    for count in (0, 1, 7, 8, 1001):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, np.uint32)
        data = pack(ids, bits)
        assert len(data) == -(-count * bits // 8)
        assert unpack(data, bits, count).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_shard_reader_reads_any_range_and_rejects_truncated_shard():
    ids = np.random.default_rng(0).integers(
        0, 2**11, 3 * TOKENS_PER_BLOCK + 5, np.uint32
    )
    documents = enumerate(np.split(ids, [1, 1, TOKENS_PER_BLOCK, TOKENS_PER_BLOCK + 9]))
    sink = pa.BufferOutputStream()
    assert write_shard(sink, documents, 11, most_ids=10**9) == (5, len(ids))
    data = sink.getvalue()
    shard = ShardReader(pa.BufferReader(data))
    for start, end in [
        (0, 0),
        (5, 6),
        (TOKENS_PER_BLOCK - 1, 2 * TOKENS_PER_BLOCK + 1),
        (0, len(ids)),
    ]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    assert shard.document(3)[:2] == (3, TOKENS_PER_BLOCK)
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(data[:-1]))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text()
            | st.sampled_from([" ", "\n", "\xa0", "\x1c", "́", "Σ", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in word_encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    word_encoder, tokenizer = encoders
    monkeypatch.setattr(encoding, "_MOST_KNOWN_WORDS", 50)
    monkeypatch.setattr(encoding, "_PIECE_BYTES", 500)
    texts = [generate_text(random.Random(seed), 40) for seed in range(20)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in word_encoder.encode(pa.array(texts))] == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        encoding.WordEncoder(get_tokenizer_path(BY_BYTE).read_text(encoding="utf-8"))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name, end_id, bits", [(BY_WORD, 2, 16), (BY_BYTE, 70_000, 17)]
)
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, name, end_id, bits):
    rows = generate_edge_case_documents() + [
        (50, generate_text(random.Random(1), 40_000))
    ]
    output_dir = str(tmp_path / "token files")
    tokenizer_path = str(get_tokenizer_path(name))
    write_tokens(
        make_df(spark, rows),
        output_dir,
        tokenizer_path,
        end_id,
        name == BY_WORD,
        shard_ids=3_000,
    )
    # Simulate an orphaned file left by a failed task attempt.
    Path(output_dir, "shard-0000000-00000-0.tokens").write_bytes(b"made-up debris")

    stored_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter(
        (r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in stored_rows
    ) == Counter(
        (r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end_id)
        for r in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    shards = list_shards(spark, output_dir).collect()
    assert (
        len(shards) > 8
        and ShardReader(pa.OSFile(shards[0].path.removeprefix("file:"))).bits == bits
    )
    with pytest.raises(FileExistsError):
        write_tokens(make_df(spark, rows), output_dir, tokenizer_path, end_id)
