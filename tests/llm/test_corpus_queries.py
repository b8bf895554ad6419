"""Test the predefined corpus queries and the pipeline on the sample corpus."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sin, transform

import corpus_pipeline
from tests.helpers import create_df, collect_dicts, values
from tests.llm.support import (
    edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_host_rules import reference_text_counts
from tests.llm.test_sanitisation import found_slowly
from tests.llm.test_simhash import reference_simhash
from tickvault.llm import host_rules, queries, queries_sql
from tickvault.llm.corpus import read_table
from tickvault.scaling.scratch import materialize


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }


def test_pii_span_digests_match_reference(spark, sample_dir, texts):
    actual = collect_dicts(queries.personal_data_spans(spark, sample_dir))
    assert len(actual) == len(texts)
    for row in actual:
        base_spans = ",".join(
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end, _ in found_slowly(texts[row["doc_id"]])
        )
        assert row["base_sha256"] == hashlib.sha256(
            base_spans.encode()
        ).hexdigest() and row["spans"].startswith(base_spans)
        assert all(
            row[f"n_{pii_type}"] == base_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        )


def test_texts_round_trip_and_pack_with_little_padding(spark, sample_dir, texts):
    encoded = values(
        queries.bpe_round_trip(spark, sample_dir),
        "doc_id",
        "decoded_sha256",
        "n_tokens",
    )
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert [row[:2] for row in encoded] == sorted(digests.items())
    chunks = collect_dicts(queries.packed_pieces(spark, sample_dir))
    assert {(row["doc_id"], row["doc_tokens"] - 1) for row in chunks} == {
        (row[0], row[2]) for row in encoded
    }
    assert sum(row["length"] for row in chunks) > 0.99 * 1024 * len(
        {row["sequence_id"] for row in chunks}
    )


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, column, folds, fold):
    labels = {
        row["doc_id"]: row[column] for row in read_parquet_rows(sample_dir, "labels")
    }
    scored = collect_dicts(query(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_fingerprints_are_16_hex_digits_and_duplicates_share_component(
    spark, sample_dir, texts
):
    actual = values(
        queries.simhash_groups(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert all(
        fingerprint == f"{reference_simhash(texts[doc_id]):016x}"
        for doc_id, fingerprint, _ in actual
        if len(texts[doc_id]) < 800
    )
    assert len(
        {(texts[doc_id], component_id) for doc_id, _, component_id in actual}
    ) == len(set(texts.values()))


def test_rule_counts_match_reference(spark, sample_dir, texts):
    actual = values(
        queries.host_rule_verdicts(spark, sample_dir),
        "doc_id",
        *host_rules.COUNT_COLUMNS,
        "base_failed",
    )
    assert actual == [
        (doc_id, *reference_text_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]


def test_page_texts_extracts_article_content(spark, sample_dir):
    def extract_article(page_html):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    pages = read_parquet_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert values(
        queries.page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_embedding_groups_match_reference_sql(spark, sample_dir, tmp_path):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    perturbed = transform(
        "embedding", lambda x, i: (x + sin(i * col("vec_id")) * 0.0355).cast("float")
    )
    with_near_duplicates_df = embeddings_df.union(
        embeddings_df.withColumns(
            {"embedding": perturbed, "vec_id": -col("vec_id") - 1}
        )
    )
    with_near_duplicates_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as db:
        db.execute(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
        )
        expected = db.sql(queries_sql.EMBEDDING_GROUPS).fetchall()
    assert 0 < sum(row[1] for row in expected) < len(expected)
    assert sort_rows(
        map(tuple, queries.embedding_groups(spark, str(tmp_path)).collect())
    ) == sort_rows(expected)


def run_stages(spark, docs, sample_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, sample_dir):
    # The insults and the email address are synthetic test data.
    injected_texts = {
        -1: generate_text(1, 400),
        -2: "again and again " * 50,
        -3: f"{generate_text(3)} stupid worthless idiot {generate_text(4)}",
        -4: generate_text(5, 3000) + " Indeed.",
        -5: generate_text(5, 3000),
        -6: f"{generate_text(6)} Write to jo@mail.example",
    }
    injected_df = create_df(
        spark,
        "doc_id bigint, text string",
        [*injected_texts.items(), *edge_case_rows(3000)],
    )
    docs = with_conflicting_columns(
        read_table(spark, sample_dir, "documents").unionByName(
            injected_df, allowMissingColumns=True
        )
    )
    results = run_stages(spark, docs, sample_dir)
    ids = [set(values(result, "doc_id")) for result in results]
    dropped_ids = [
        (before - after) & {*injected_texts, *range(9000, 9009)}
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [{-2, 9000, 9001, 9002, 9004}, {-3}, {-4}, set(), set()]

    actual = values(
        results[-2].where("doc_id IN (-1, -6, 9006) OR doc_id IS NULL"),
        "text",
        "n_chars",
    )
    expected = [
        injected_texts[-1],
        f"{generate_text(6)} Write to [EMAIL]",
        generate_text(9005),
        generate_text(9006),
        generate_text(9007),
    ]
    assert actual == sorted((text, len(text)) for text in expected)


def test_every_stage_handles_empty_input(spark, sample_dir):
    empty_df = read_table(spark, sample_dir, "documents").limit(0)
    assert all(result.isEmpty() for result in run_stages(spark, empty_df, sample_dir))
