"""Token ids as binary columns, and a cache that tokenizes each distinct word once.

Ids are stored as contiguous little-endian unsigned 32-bit integers. Training data loaders can
memory-map this layout directly, and Spark treats it as opaque bytes.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

from tickvault.llm.tasks import strings

ID = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20

# Cache size limit per worker. The cache is scanned once per batch, so a larger one is not worth the cost.
CACHE_BYTES = 24 << 20


def broadcast_vocabulary(path: str | None, default_name: str) -> Broadcast:
    """Broadcast the vocabulary file at ``path``, falling back to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    vocabulary_path = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if vocabulary_path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary_path} is too large for a vocabulary")
    return SparkSession.active().sparkContext.broadcast(vocabulary_path.read_bytes())


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID.itemsize).cast("bigint")


def concat_binary_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive ``offsets``."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), b""
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow a visible character; return the words and per-text offsets.

    Only one- and two-byte characters are recognized as visible. A missed split is harmless.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & (
        (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3)
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets),
        data_buffer or pa.py_buffer(b""),
    )
    return words, np.searchsorted(word_offsets, text_offsets)


class WordCache:
    """Cache token ids per word, for tokenizers where a space after a word always starts a new token.

    Cached words and their ids stay in Arrow arrays, so only cache misses become Python objects. When
    the cache exceeds ``max_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes] | pa.Array],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    @property
    def size(self) -> int:
        """The size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._ids.nbytes

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        words, offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        self._uses[cache_indices] += np.bincount(word_indices)
        token_ids = concat_binary_parts(
            self._ids.take(cache_indices).take(word_indices), offsets
        )
        while self.size > self._max_bytes:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used] // 2,
            )
        return token_ids

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Add any missing ``distinct_words`` to the cache and return the cache index of each word."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(self._encode_words(strings(new_words).tolist()), pa.binary())
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        self._uses = np.r_[self._uses, np.zeros(len(new_words), np.int64)]
        return cache_indices
