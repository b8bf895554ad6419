"""Turn raw documents into packed training sequences: filter, deduplicate, sanitise and pack.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but
the last preserve the input columns. Intermediate results are written to the shared checkpoint
directory, so losing an executor never recomputes an earlier stage.

Every stage treats null text as empty, reads texts of any length without truncation, processes rows
with null ids normally, accepts extra columns with any name, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tickvault.llm import host_rules, packing, sanitisation, simhash, toxicity
from tickvault.llm.corpus import TOXICITY_SPLIT, read_table
from tickvault.scaling.scratch import new_scratch_path, scratch_scope
from tickvault.session import build_session, configure_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from failing sources.

    A document or source exactly at a threshold is kept. A document without a source is checked against
    the document-level rules only. Duplicate rows are each counted, and are kept or dropped together.
    """
    configure_session(spark)
    return host_rules.filter_passing_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the corpus's training labels, then drop documents it flags as toxic.

    A document scoring exactly 0.5 is dropped. Empty text scores the same as text with no matches, null
    labels are ignored, and duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(
            docs, TOXICITY_SPLIT.training_labels(spark, sf_dir)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each group of exact or near duplicates.

    Texts without words form one group. Null ids sort last, and a row hash breaks ties between equal ids.
    """
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that could reveal it. All rows are kept, and ``n_chars`` is recomputed.

    Null and empty texts are unchanged. Duplicate rows are masked identically, and a term exactly at the
    threshold is sanitised.
    """
    configure_session(spark)
    return sanitisation.sanitise(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids, checksum and position in a packed sequence.

    Empty text yields one chunk containing only the separator. Duplicate rows are each packed, chunks of
    equal length are ordered by a hash, and columns other than the id and the text are ignored.
    """
    configure_session(spark)
    packed_df = packing.pack_documents(docs, max_tokens=1024).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. The result is empty if every document is dropped."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        checkpoint_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the padded training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--pad-all",
        action="store_true",
        help="also pad sequences whose length is a power of two",
    )
    args = parser.parse_args()
    packed_df = run(build_session(), args.corpus)
    packing.assemble_sequences(
        packed_df, pads_powers_of_two=args.pad_all
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
