"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The dtype of token ids stored in binary DataFrame columns.
TOKEN_ID = np.dtype("<u4")

# Number of distinct words whose token ids each worker caches, at about 40 bytes per entry.
REMEMBERED_WORDS = 1_600_000

_WORDS_PER_CALL = 64
_SEPARATOR = "~"
_WHITE_SPACE_PROBE = " It's  a\ttest,\n\n42 Times\r\nover.\x0b\x0ce \u0301 ~ 'll ~\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. `path` must be readable from every executor."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count of each text."""
        ids, ends = _get_encoder(self.path).encode(texts)
        # Arrow's memory pool retains freed memory, and a worker lives as long as its executor.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        encoded = self.id_lists(texts.to_pylist())
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), np.cumsum(
            list(map(len, encoded)), dtype=np.int64
        )

    def id_lists(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _WordEncoder:
    """Encoder with a per-word cache, for tokenizers that drop whitespace and never merge across it.

    Most words in a corpus are cache hits, so only new words are tokenized. This produces the same token ids
    as encoding whole texts, several times faster.
    """

    def __init__(self, text_encoder: _TextEncoder, separator_id: int):
        self._plain = text_encoder
        self._separator_id = separator_id
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        encoded = self._recall(dict_array.dictionary.cast(pa.string())).take(
            dict_array.indices
        )
        _, offsets, data = encoded.buffers()
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        ends = (
            np.frombuffer(offsets, np.int64, len(encoded) + 1)[word_ends]
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(data, TOKEN_ID, ends.max(initial=0)), ends

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as binary, tokenizing and caching any misses. `words` must be distinct."""
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._tokenize(new_words.to_pylist())]),
        )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.Array:
        """Tokenize words in separator-delimited batches to amortize the tokenizer's high per-text overhead."""
        ids, offsets = [], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            for word_ids in self._tokenize_group(
                words[start : start + _WORDS_PER_CALL]
            ):
                ids += word_ids
                offsets.append(len(ids))
        buffers = [
            None,
            pa.py_buffer(np.array(offsets) * TOKEN_ID.itemsize),
            pa.py_buffer(np.array(ids, TOKEN_ID)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _tokenize_group(self, words: list[str]) -> list[list[int]]:
        (ids,) = self._plain.id_lists([f" {_SEPARATOR} ".join([*words, ""])])
        if ids.count(self._separator_id) != len(words):
            return self._plain.id_lists(words)
        ends = [i for i, token in enumerate(ids) if token == self._separator_id]
        return [ids[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)]


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _TextEncoder | _WordEncoder:
    """Return the encoder for a tokenizer file, cached per worker and reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each task has only one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _TextEncoder(tokenizer)
    text_ids, separator_ids, *word_ids = encoder.id_lists(
        [_WHITE_SPACE_PROBE, _SEPARATOR, *_WHITE_SPACE_PROBE.split()]
    )
    can_encode_by_word = len(separator_ids) == 1 and text_ids == list(
        chain.from_iterable(word_ids)
    )
    return _WordEncoder(encoder, separator_ids[0]) if can_encode_by_word else encoder
