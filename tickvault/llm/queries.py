"""Predefined corpus reports: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables.
Where an operator's output is large or sensitive, the report returns a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tickvault.llm import (
    bpe,
    embedding_dedup,
    host_rules,
    line_quality,
    packing,
    page_differencing,
    sanitisation,
    simhash,
    toxicity,
)
from tickvault.llm.corpus import QUALITY_SPLIT, TOXICITY_SPLIT, HoldoutSplit, read_table
from tickvault.llm.personal_data import PII_TYPES


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _select_predictions(
    scored: DataFrame, split: HoldoutSplit, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", split.is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and spans, including the spans of terms that disclose PII."""
    return sanitisation.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_TYPES
        ],
        sha2(_format_spans(_filter_spans_by_kind(*PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, TOXICITY_SPLIT.training_labels(spark, data_dir)
    )
    return _select_predictions(
        toxicity.score_documents(documents, model), TOXICITY_SPLIT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by line quality with a model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = line_quality.fit_line_model(
        documents, QUALITY_SPLIT.training_labels(spark, data_dir)
    )
    n_bad_lines = size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    scored = line_quality.score_documents(documents, model)
    return _select_predictions(
        scored, QUALITY_SPLIT, size("line_scores").alias("n_lines"), n_bad_lines
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = page_differencing.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for verifying the round trip."""
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the sequence and offset of each document chunk when packed into 1,024-token sequences."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition counts, and apply the rules to each document and its source."""
    return host_rules.apply_rules(read_table(spark, data_dir, "documents"))
