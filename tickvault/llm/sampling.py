"""Deterministic, size-bounded sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from tickvault.llm.columns import uniform
from tickvault.scaling.scratch import materialize_with_metrics
from tickvault.session import is_small_input


def sample_by_hash(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Return the ``sample_size`` rows whose unique ``keys`` hash lowest, regardless of partitioning.

    A plain limit would send that many rows from every partition to a single task, so a large
    DataFrame is counted first and prefiltered by hash to about twice the sample size.
    """
    if not is_small_input(df):
        df, (row_count,) = materialize_with_metrics(df, count("*"))
        df = df.where(uniform(*keys) * row_count <= 2 * sample_size + 100)
    return df.orderBy(uniform(*keys)).limit(sample_size)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` of the ``labels``.

    Labels other than 0 and 1 are ignored, duplicates are dropped, and a document with both labels
    yields one example of each. Only the sampled labels are broadcast; texts are not shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    matched_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    return documents.select("doc_id", "text").join(
        broadcast(sample_by_hash(matched_labels, sample_size, "doc_id", "label")),
        "doc_id",
    )
