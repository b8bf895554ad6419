"""Read and write folders of JSON Lines files in parallel across executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, from_json, json_object_keys, sort_array

from tickvault.functions.json_values import to_json_line


def write_documents(df: DataFrame, document: Column, folder: str) -> None:
    """Write the ``document`` struct of each row as one JSON line. The folder must not exist."""
    df.select(to_json_line(document)).write.text(folder)


def read_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read documents with a declared schema. The sorted ``keys`` distinguish explicit nulls from missing keys."""
    parsed_df = spark.read.text(folder).select(
        from_json("value", schema, {"mode": "FAILFAST"}).alias("document"),
        sort_array(json_object_keys("value")).alias("keys"),
    )
    return parsed_df.select("document.*", "keys", array_size("keys").alias("key_count"))
