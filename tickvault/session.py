"""Spark session setup and library-specific tuning settings."""

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # The default, INT96, has no usable statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Inputs up to this total size do not justify an extra job for skew detection or scan pruning.
SMALL_INPUT_BYTES = "spark.tickvault.smallInputBytes"
# A key with at most this many rows is never split across tasks.
MIN_SLICE_ROWS = "spark.tickvault.minSliceRows"
# Maximum measured size at which a batch's keys are broadcast to filter the scan of a stored table.
MAX_BROADCAST_BYTES = "spark.tickvault.maxBroadcastBytes"
# Number of asset hash buckets per section (such as a month) in a new warehouse table.
BUCKETS = "spark.tickvault.buckets"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 8 << 20,
    MIN_SLICE_ROWS: 100_000,
    MAX_BROADCAST_BYTES: 64 << 20,
    BUCKETS: 2,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return one of the library's tuning settings from the session, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, without running a job.

    Spark treats a source of unknown size, such as an RDD, as very large.
    """
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small_input(*dfs: DataFrame) -> bool:
    """Return whether the combined input size is within ``SMALL_INPUT_BYTES``, so it easily fits in one task."""
    return sum(map(input_bytes, dfs)) <= get_setting(
        dfs[0].sparkSession, SMALL_INPUT_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required runtime SQL settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resource sizing come from ``settings`` or from spark-submit."""
    builder = (
        SparkSession.builder.appName("tickvault")
        # Recording the Python call site of every expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One micro-batch generates more classes than the default cache of 100 holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000").config(map=settings or {})
    )
    return configure_session(builder.getOrCreate())
