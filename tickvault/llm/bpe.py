"""Linear-time byte-level BPE using greedy longest matching with backtracking.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible, meaning that
running the merges on the pair's bytes yields the same two tokens. The encoder takes the longest token
at each position, tries shorter ones until one is compatible with the previous token, and backtracks if
none is. Each prefix has a unique encoding, so no position is reached twice, and the cost per byte is
the same for a megabyte without whitespace as for a single word.
"""

import base64
import functools
import math
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, when

from tickvault.llm.columns import sanitize_text
from tickvault.llm.tasks import map_slices, strings
from tickvault.llm.token_ids import (
    ID,
    WordCache,
    count_token_ids,
    concat_binary_parts,
    broadcast_vocabulary,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the rank files were trained with. Merges never cross match boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRETOKENIZE_REGEX = regex.compile(PRETOKENIZE_PATTERN)
_MAX_CACHED_PAIRS = 1 << 19


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = [line.split() for line in rank_file.splitlines() if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """BPE encoder for one rank file. Bytes are decoded as Latin-1 because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._spelling = {rank: token for token, rank in self._ranks.items()}
        self._shorter = {
            rank: self._longest_prefix(token) for token, rank in self._ranks.items()
        }
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()

    def _longest_prefix(self, token: str) -> int | None:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _survives_merging(self, left: int, right: int) -> bool:
        """Return whether applying merges, lowest rank first, reproduces these two tokens from their bytes."""
        pair = [self._spelling[left], self._spelling[right]]
        get_rank = self._ranks.get
        parts = list(pair[0] + pair[1])
        ranks = [
            get_rank(first + second, math.inf)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) != math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == pair

    def _may_follow(self, left: int, right: int) -> bool:
        is_compatible = self._compatible.get(cache_key := left << 32 | right)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._survives_merging(
                left, right
            )
        return is_compatible

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the pre-tokenization pattern."""
        piece_str = piece.decode("latin-1")
        if piece_str in self._ranks:
            return [self._ranks[piece_str]]
        longest_match = [0] * len(piece)
        for end, (token, offset) in self._automaton.iter(piece_str):
            longest_match[end - offset] = token

        tokens, pos, token = [], 0, longest_match[0]
        while True:
            if token is None:
                token = tokens.pop()
                pos -= len(self._spelling[token])
            elif not tokens or self._may_follow(tokens[-1], token):
                tokens.append(token)
                pos += len(self._spelling[token])
                if pos == len(piece):
                    return tokens
                token = longest_match[pos]
                continue
            token = self._shorter[token]

    def encode(self, text: str) -> bytes:
        """Encode text as token ids packed into little-endian uint32 bytes."""
        ids = []
        for piece in _PRETOKENIZE_REGEX.findall(text):
            ids += self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _cached_encoder(rank_file: bytes) -> WordCache:
    return WordCache(functools.partial(map, Encoder(read_ranks(rank_file)).encode))


@functools.lru_cache(maxsize=1)
def _tokens_by_id(rank_file: bytes) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and a trailing null for out-of-range ids."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def _decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    flat_ids = np.frombuffer(b"".join(strings(ids)), ID)
    offsets = np.r_[0, np.cumsum(pc.binary_length(ids).to_numpy()) // ID.itemsize]
    return concat_binary_parts(
        tokens.take(np.minimum(flat_ids, len(tokens) - 1)), offsets
    )


def encode(text: Column | str, ranks_path: str | None = None) -> Column:
    """Encode text as token ids in the :mod:`tickvault.llm.token_ids` format, with no special tokens.

    ``ranks_path`` points to a file with one base64-encoded token and its rank per line.
    """
    ranks = broadcast_vocabulary(ranks_path, DEFAULT_RANKS)
    return map_slices(
        lambda texts: _cached_encoder(ranks.value).encode(texts),
        pa.binary(),
        sanitize_text(text),
    )


def decode(ids: Column | str, ranks_path: str | None = None) -> Column:
    """Decode token ids to bytes, returning null if the ids are null, truncated or out of vocabulary."""
    ranks = broadcast_vocabulary(ranks_path, DEFAULT_RANKS)
    has_valid_length = octet_length(ids) % ID.itemsize == 0
    safe_ids = when(has_valid_length, coalesce(ids)).otherwise(lit(b""))
    decoded = map_slices(
        lambda batch: _decode(batch, _tokens_by_id(ranks.value)), pa.binary(), safe_ids
    )
    return when(has_valid_length, decoded)


def encode_documents(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each document's ``ids`` and ``n_tokens``, without a shuffle.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ``doc_id`` are kept,
    extra columns are ignored, and empty input produces an empty result.
    """
    encoded = documents.select("doc_id", encode("text", ranks_path).alias("ids"))
    return encoded.withColumn("n_tokens", count_token_ids("ids"))
