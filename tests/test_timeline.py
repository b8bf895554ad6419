"""Tests that slicing a hot key distributes its rows across tasks without changing the results."""

import random

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.helpers import create_df, collect_dicts, settings
from tickvault.scaling import timeline as t
from tickvault.session import MIN_SLICE_ROWS


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["sparse"] * 5 + ["a", "b", None]

    def generate_value(key):
        return (
            None
            if rng.random() < (0.97 if key == "sparse" else 0.3)
            else rng.randrange(-9, 99)
        )

    sampled_keys = [rng.choice(keys) for _ in range(600)] + ["single"]
    return [
        (key, rng.randrange(5), row_id, generate_value(key))
        for row_id, key in enumerate(sampled_keys)
    ]


def sorted_events_for_key(events, key):
    return sorted((row for row in events if row[0] == key), key=lambda row: row[1:3])


def create_timeline(spark, events):
    return t.Timeline.of(
        create_df(spark, "key string, at int, id int, v int", events),
        ["key"],
        ["at", "id"],
    )


def test_scan_functions_match_python_reference(spark, events, at_both_sizes):
    value_col = col("v")
    scanned = create_timeline(spark, events).scan(
        pos=t.row_index(),
        before=t.lag_value(col("id")),
        after=t.lead_value(col("id")),
        first=t.first_before(value_col),
        highest=t.max_before(value_col),
        total=t.sum_before(value_col),
    )
    scanned = scanned.scan(
        last=t.last_before(value_col), positive=t.count_before(value_col > 0)
    )
    actual = {row["id"]: tuple(row.values())[4:] for row in collect_dicts(scanned.rows)}

    expected = {}
    for key in {row[0] for row in events}:
        rows = sorted_events_for_key(events, key)
        ids = [None, *[row[2] for row in rows], None]
        for i, row in enumerate(rows):
            prior_values = [
                prior_row[3] for prior_row in rows[:i] if prior_row[3] is not None
            ]
            first, last = (
                (prior_values[0], prior_values[-1]) if prior_values else (None, None)
            )
            max_value = max(prior_values, default=None)
            positive_count = sum(value > 0 for value in prior_values)
            expected[row[2]] = (
                i,
                ids[i],
                ids[i + 2],
                first,
                max_value,
                sum(prior_values),
                last,
                positive_count,
            )
    assert actual == expected


def test_lag_and_lead_skip_slices_emptied_by_filter(spark, events, as_if_large):
    filtered = create_timeline(spark, events).where(
        (col("key") == "hot") & col("at").isin(0, 4)
    )
    scanned = filtered.scan(
        before=t.lag_value(col("id")), after=t.lead_value(col("id"))
    )
    ids = [row[2] for row in sorted_events_for_key(events, "hot") if row[1] in (0, 4)]
    actual = {
        (row["before"], row["id"], row["after"]) for row in collect_dicts(scanned.rows)
    }
    assert actual == set(zip([None, *ids], ids, [*ids[1:], None]))


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, as_if_large
):
    key = when(col("id") < 20_000, -1).otherwise(col("id") / 50).cast("int")
    skewed_df = spark.range(60_000).select("id", key.alias("key"), lit(0).alias("at"))
    with settings(
        spark,
        {
            MIN_SLICE_ROWS: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        indexed_df = (
            t.Timeline.of(skewed_df, ["key"], ["at", "id"]).scan(pos=t.row_index()).rows
        )
        hot_key_df = indexed_df.withColumn("task", spark_partition_id()).where(
            "key = -1"
        )
        tasks = collect_dicts(
            hot_key_df.groupBy("task").agg(
                count_if(col("pos") == col("id")).alias("right")
            )
        )
    assert sum(task["right"] for task in tasks) == 20_000
    assert max(task["right"] for task in tasks) < 10_000


def test_row_index_is_correct_with_large_slice_count(spark, as_if_large):
    df = spark.range(40_000).withColumn("key", col("id") < 30_000)
    with settings(spark, {MIN_SLICE_ROWS: "1", "spark.sql.shuffle.partitions": "4000"}):
        indexed_df = t.Timeline.of(df, ["key"], ["id"]).scan(pos=t.row_index()).rows
        assert indexed_df.where("key AND pos = id").count() == 30_000
