"""Read corpus tables and split their labels into training and holdout sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tickvault.session import configure_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a corpus folder."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class HoldoutSplit:
    """A target column in ``labels`` and the fold of documents held out from training on it."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Return whether a document's id hashes to the holdout fold. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the labelled documents that are not held out."""
        labels = read_table(spark, data_dir, "labels")
        return labels.where(~self.is_held_out()).select(
            "doc_id", col(self.column).alias("label")
        )


TOXICITY_SPLIT = HoldoutSplit("toxic", folds=5, held_out_fold=0)
QUALITY_SPLIT = HoldoutSplit("quality", folds=3, held_out_fold=1)
