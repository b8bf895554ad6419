"""Test that every token is packed exactly once and that the plan matches packing one chunk at a time."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import create_df, collect_dicts, settings, values
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.llm.test_bpe import FRAGMENTS
from tickvault.llm import packing


@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_plan_matches_sequential_shortest_pack_first(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 16:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length
    patterns = packing.plan_patterns(Counter(lengths), 16)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    packed_lengths = [
        size
        for pattern in patterns
        for size, num_chunks in pattern.runs
        for _ in range(num_chunks * pattern.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


@pytest.fixture(scope="module")
def encoders():
    content = Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_TOKENIZER).read_bytes()
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return packing.text_encoder(content), tokenizer


@hypothesis.settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"])
        ).map("".join)
    )
)
def test_batched_word_encoding_matches_full_text_encoding(encoders, texts):
    encode, tokenizer = encoders
    expected = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for text in texts
    ]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_are_chunked_losslessly_and_packed_without_gaps(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = edge_case_rows(20_000) + [
        (1, "a <|endoftext|>  b \n c  d "),
        (2, "x" + " x" * 62),
    ]
    rows += [(seed, generate_text(seed, seed % 40 + 1)) for seed in range(3, 200)]
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), 64, path
    ).cache()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert values(packed_df, "doc_id", "start", "doc_tokens", "ids") == sort_rows(
        expected
    )

    sequences = defaultdict(list)
    for sequence_id, offset, length, ids in values(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        sequences[sequence_id].append((offset, length, ids))
    assert list(sequences) == list(range(len(sequences)))
    assert sum(len(chunk[3]) for chunk in expected) / 4 > 0.99 * 64 * len(sequences)
    for sequence in collect_dicts(
        packing.assemble_sequences(packed_df, 64, padding_id=7)
    ):
        offsets, lengths, ids = zip(*sequences[sequence["sequence_id"]])
        assert [*offsets, sequence["n_tokens"]] == [
            0,
            *accumulate(lengths),
        ] and sequence["n_tokens"] <= 64
        assert sequence["ids"] == b"".join(ids) + b"\7\0\0\0" * (64 - sum(lengths))
    packed_df.unpersist()


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 5, id % 31 + 1) AS length"
    chunks_df = spark.range(3000).selectExpr(
        "id % 2900 AS id", length_expr, "'mine' AS rank"
    )

    def collect_assignments(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            packed_df = packing.assign_to_sequences(
                chunks_df.repartition(num_partitions).selectExpr("*", "-1 AS offset"),
                32,
            )
            return values(packed_df, "sequence_id", "offset", "id", "length", "rank")

    baseline = collect_assignments(2)
    assert (
        baseline == collect_assignments(7)
        and len({row[:2] for row in baseline}) == 3000
    )


def test_padding_is_optional_for_power_of_two_lengths(spark):
    schema = (
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary"
    )
    packed_df = create_df(
        spark,
        schema,
        [(length, 0, length, length, b"\1\0\0\0" * length) for length in (3, 4, 6, 8)],
    )
    sequences = values(
        packing.assemble_sequences(packed_df, 8, pads_powers_of_two=False),
        "n_tokens",
        "ids",
    )
    assert [(n_tokens, len(ids) // 4) for n_tokens, ids in sequences] == [
        (3, 8),
        (4, 4),
        (6, 8),
        (8, 8),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_to_sequences(
            create_df(spark, "length int", [(1,), (length,)]), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(create_documents_df(spark, [])).collect() == []
