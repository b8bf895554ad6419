"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, values
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    get_physical_plan,
    generate_text,
)
from tickvault.llm import bpe
from tickvault.llm.token_ids import WordCache

FRAGMENTS = [
    *"aae  \n\t'.!0=é 　\x85\x1c中😀",
    "'s",
    "'ll",
    "the",
    "ing",
    "aaaa",
    "<|endoftext|>",
]


def build_encoders(ranks_file):
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], ranks_file).read_bytes())
    reference_encoder = tiktoken.Encoding(
        ranks_file,
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return (
        bpe.Encoder(ranks),
        lambda text: np.array(reference_encoder.encode_ordinary(text), "<u4").tobytes(),
    )


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def pair(request):
    return build_encoders(request.param)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cn", "Cs"])
        ).map("".join)
    )
)
def test_per_word_encoding_matches_tiktoken(pair, texts):
    encoder, reference_encode = pair
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    assert WordCache(lambda words: map(encoder.encode, words)).encode(
        batch
    ).to_pylist() == list(map(reference_encode, texts))


def test_cache_respects_size_limit_and_retains_frequent_words(pair):
    (encoder, reference_encode), cache_misses = pair, []

    def encode_words(words):
        cache_misses.extend(words)
        return map(encoder.encode, words)

    cache = WordCache(encode_words, max_bytes=2000)
    for seed in range(20):
        texts = [generate_text(seed) + " often" * 9, ""]
        assert (
            cache.encode(pa.array(texts)).to_pylist()
            == list(map(reference_encode, texts))
            and cache.size <= 2000
        )
    assert cache_misses.count(" often") == 1
    assert (
        cache.encode(pa.array(["x" * 5000])).to_pylist()
        == [reference_encode("x" * 5000)]
        and cache.size <= 2000
    )


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "0", "日本", "-=", "therein"])
def test_backtracking_on_long_inputs_matches_tiktoken(pair, unit):
    encoder, reference_encode = pair
    assert all(
        encoder.encode(unit * count) == reference_encode(unit * count)
        for count in (*range(1, 70), 4999)
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Encoder({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows, (_, reference_encode) = edge_case_rows(), build_encoders(bpe.DEFAULT_RANKS)
    encoded_df = bpe.encode_documents(create_documents_df(spark, rows)).withColumn(
        "bytes", bpe.decode("ids")
    )
    assert get_physical_plan(encoded_df).count("Exchange") == get_physical_plan(
        create_documents_df(spark, rows)
    ).count("Exchange")
    assert values(encoded_df, "doc_id", "ids", "n_tokens", "bytes") == sort_rows(
        (
            doc_id,
            ids := reference_encode(text or ""),
            len(ids) // 4,
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    assert bpe.encode_documents(create_documents_df(spark, [])).collect() == []


def test_null_truncated_or_unknown_ids_decode_to_null(spark):
    ids_df = create_df(
        spark, "ids binary", [(None,), (b"\0\0\0",), (b"\xff" * 4,), (b"\0\0\0\0",)]
    )
    assert values(ids_df.select(bpe.decode("ids").alias("bytes")), "bytes") == [
        None,
        None,
        None,
        b"!",
    ]
