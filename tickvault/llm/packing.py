"""Pack tokenized documents into fixed-length training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., 2021) builds its plan from a histogram of chunk
lengths instead of individual chunks, so the plan size depends only on the sequence length. Each
chunk is then assigned to a slot by its rank among chunks of the same length.
"""

import functools
import heapq
import json
import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    lit,
    posexplode_outer,
    row_number,
    rpad,
    size,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickvault.llm.columns import uniform, sanitize_text
from tickvault.llm.tasks import map_slices, strings
from tickvault.llm.token_ids import ID, WordCache, count_token_ids, broadcast_vocabulary
from tickvault.scaling.scratch import materialize
from tickvault.session import get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Approximate cap on the buckets used to rank chunks, plus one extra bucket per length.
_MAX_BUCKETS = 1 << 18
_BUCKETS_PER_PARTITION = 8
# Maximum row count for broadcasting the slot table. Each row holds only a few integers.
_MAX_BROADCAST_SLOTS = 1 << 20
_WORDS_PER_CALL = 256


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``filled`` tokens in ``runs`` of (length, chunk count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, num_chunks: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``num_chunks`` chunks of ``length`` appended."""
        runs = self.runs
        filled = self.filled + length * num_chunks
        if runs and runs[-1][0] == length:
            runs, num_chunks = runs[:-1], num_chunks + runs[-1][1]
        return Pattern(filled, (*runs, (length, num_chunks)), count)


def plan_patterns(histogram: dict[int, int], max_tokens: int) -> list[Pattern]:
    """Build packing patterns by assigning chunks, longest first, to the shortest sequences that fit them."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            remaining -= num_assigned
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
        # No existing sequence has capacity, so fill each new sequence before starting the next.
        num_full, remainder = divmod(remaining, max_tokens // length)
        for num_chunks, count in ((max_tokens // length, num_full), (remainder, 1)):
            if num_chunks and count:
                heapq.heappush(
                    patterns,
                    Pattern(length * num_chunks, ((length, num_chunks),), count),
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table from each chunk length and rank range to its target sequences and offsets."""
    rows, next_rank_by_length, sequence_id = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + num_chunks * pattern.count
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank_by_length[length] - 1,
                    num_chunks,
                    sequence_id,
                    offset,
                )
            )
            offset += length * num_chunks
        sequence_id += pattern.count
    columns = [
        "length",
        "first_rank",
        "last_rank",
        "pieces",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _join_words_at_safe_boundaries(words: list[str]) -> Iterator[str]:
    """Concatenate words only at boundaries where the tokenizer is guaranteed to split."""
    batch: list[str] = []
    for word in words:
        if batch and (
            len(batch) == _WORDS_PER_CALL or word[0] != " " or batch[-1][-1].isspace()
        ):
            yield "".join(batch)
            batch = []
        batch.append(word)
    yield "".join(batch)


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[str]
) -> pa.Array:
    """Encode words in batches, finding word boundaries from token byte lengths (cheaper than offsets)."""
    ids = np.fromiter(
        chain.from_iterable(
            _ids(tokenizer, batch) for batch in _join_words_at_safe_boundaries(words)
        ),
        ID,
    )
    word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
    offsets = (
        np.searchsorted(np.cumsum(token_bytes[ids]), word_ends, "right").astype(
            np.int32
        )
        * ID.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits before spaces and maps each byte to one token character."""
    model = config["model"]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and "merges" in model
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token ids from the contents of a ``tokenizers`` JSON file."""
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    config = json.loads(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_plain_byte_level(config):
        return lambda texts: pa.array(
            [np.array(_ids(tokenizer, text), ID).tobytes() for text in strings(texts)]
        )
    vocabulary = config["model"]["vocab"]
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return WordCache(functools.partial(_encode_words, tokenizer, token_bytes)).encode


def tokenize_and_chunk(
    documents: DataFrame,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append the separator, and split it into full chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the binary ``ids`` of each chunk.
    Null or empty text yields only the separator, and special token strings are encoded as plain text.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    tokenizer = broadcast_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    separator = np.array(separator_id, ID).tobytes()
    chunk_bytes = max_tokens * ID.itemsize

    def encode_chunks(texts: pa.Array) -> pa.Array:
        encoded = (
            ids + separator for ids in strings(text_encoder(tokenizer.value)(texts))
        )
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    def get_token_offset(chunk_index: Column) -> Column:
        return chunk_index.cast("bigint") * max_tokens

    tokenized = documents.select(
        "doc_id",
        map_slices(encode_chunks, pa.list_(pa.binary()), sanitize_text("text")).alias(
            "pieces"
        ),
    )
    doc_tokens = get_token_offset(size("pieces") - 1) + count_token_ids(
        element_at("pieces", -1)
    )
    chunks = tokenized.withColumn("doc_tokens", doc_tokens).select(
        "*", posexplode_outer("pieces").alias("place", "ids")
    )
    start = get_token_offset(col("place"))
    length = count_token_ids("ids")
    return chunks.select(
        "doc_id", start.alias("start"), length.alias("length"), "doc_tokens", "ids"
    )


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length, ordered by the ``draw`` hash.

    To avoid skew, frequent lengths are range-bucketed by ``draw``. Each bucket is ranked separately
    and offset by the row count of the preceding buckets. Ranks don't depend on bucket boundaries.
    """
    target_buckets = min(
        _MAX_BUCKETS,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession),
    )
    total = max(1, sum(histogram.values()))
    lengths = range(max(histogram, default=0) + 1)
    buckets_per_length = expr(
        f"array({','.join(str(math.ceil(target_buckets * histogram.get(n, 0) / total)) for n in lengths)})"
    )
    bucketed = chunks.withColumn(
        "bucket", floor(col("draw") * buckets_per_length[col("length").cast("int")])
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw", "piece")
    )
    ranked = bucketed.withColumn("within", rank_in_bucket).join(
        broadcast(offsets), ["length", "bucket"]
    )
    return ranked.withColumn("rank", col("earlier") + col("within") - 1)


def assign_to_sequences(chunks: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows that have a ``length`` of 1 to ``max_tokens``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ordered by row
    hash, so the result does not depend on partitioning, and each duplicate row gets its own slot.
    Other columns are preserved and must be sortable; existing ``sequence_id`` and ``offset`` columns
    are overwritten. A null or out-of-range length raises ``ValueError``. Empty input returns no rows.
    """
    wrapped = chunks.select(col("length").cast("bigint"), struct("*").alias("piece"))
    materialized = materialize(wrapped.withColumn("draw", uniform("piece")))
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )

    slot_table = _build_slot_table(plan_patterns(histogram, max_tokens))
    slots = chunks.sparkSession.createDataFrame(slot_table)
    if slot_table.num_rows <= _MAX_BROADCAST_SLOTS:
        slots = broadcast(slots)
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(slots, "length")
        .where("rank BETWEEN first_rank AND last_rank")
    )
    chunk = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div pieces")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % pieces * length")
        )
    )
    return assigned.select(chunk.alias("piece")).select("piece.*")


def pack_documents(
    documents: DataFrame,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Chunk documents with :func:`tokenize_and_chunk`, then pack them with :func:`assign_to_sequences`."""
    return assign_to_sequences(
        tokenize_and_chunk(documents, max_tokens, tokenizer_path, separator_id),
        max_tokens,
    )


def assemble_sequences(
    packed_chunks: DataFrame,
    max_tokens: int = 1024,
    padding_id: int = 0,
    pads_powers_of_two: bool = True,
) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with padded ``ids`` and ``n_tokens``.

    ``doc_ids`` and ``lengths`` list the chunks in order, for building attention masks. Disable
    ``pads_powers_of_two`` if the trainer accepts unpadded sequences of 512, 256, ... tokens.
    """
    needs_padding = lit(pads_powers_of_two) | (bit_count("n_tokens") > 1)
    padded_length = when(needs_padding, max_tokens).otherwise(
        col("n_tokens").cast("int")
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padding = lit(np.array(padding_id, ID).tobytes())
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(ids, padded_length * ID.itemsize, padding).alias("ids"),
        )
    )
