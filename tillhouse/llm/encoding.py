"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import find_runs

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_PIECE_BYTES = 4 << 20
_MOST_KNOWN_WORDS = 2_500_000
_WORDS_PER_CALL = 256


class TextEncoder:
    """Tokenizes each text as a whole, without adding special tokens or truncating."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, treating null as empty."""
        for text in texts:
            yield np.array(self._ids(text.as_py() or ""), np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Tokenizes each distinct word once and caches the result, which is many times faster.

    Valid only for tokenizers that drop whitespace and never let a token span it, so that encoding
    a text equals encoding its words in sequence. The constructor checks this on a probe string.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = " It's a  probe,\tof\r\n12 words\x0b\x0cor so. "
        if next(self.encode(pa.array([probe]))).tolist() != self._ids(probe):
            raise ValueError(
                "this tokenizer encodes white space, so it needs whole texts"
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = texts.fill_null("")
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _PIECE_BYTES
        )
        for start, count in zip(*find_runs(chunk_ids)):
            words_by_text = pc.ascii_split_whitespace(texts.slice(start, count))
            words = words_by_text.flatten().dictionary_encode()
            ids_by_word = self._look_up(words.dictionary.cast(pa.large_string())).take(
                words.indices
            )
            end_offsets = ids_by_word.offsets.to_numpy()[
                words_by_text.offsets.to_numpy()[1:-1]
            ]
            yield from np.split(ids_by_word.flatten().to_numpy(), end_offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if len(self._words) > _MOST_KNOWN_WORDS:
            # Evict the newest entries: the words seen first tend to be the most frequent.
            retain_count = _MOST_KNOWN_WORDS // 2
            self._words, self._word_ids = (
                self._words[:retain_count],
                self._word_ids[:retain_count],
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *self._encode_words(new_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1))
            yield pa.LargeListArray.from_arrays(
                offsets, pa.array(tokens.ids, pa.uint32())
            )


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool, job: str) -> TextEncoder:
    """Return a cached encoder shared by all tasks of ``job`` in the same worker process."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)
