"""Test column expressions against Python's datetime and arithmetic results."""

from datetime import UTC, date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_micros

from tests.helpers import create_df, collect_dicts
from tickvault.functions import blocks, times

instants = st.datetimes(
    datetime(1600, 1, 1), datetime(9999, 12, 31), timezones=st.just(UTC)
)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@few_examples
@given(st.lists(instants, min_size=20, max_size=60))
def test_utc_dates_and_iso_formatting(spark, generated_timestamps):
    # The second timestamp falls in a DST gap if read as local time in the session time zone.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    ]
    timestamps += generated_timestamps
    ts = col("ts")
    actual_df = create_df(
        spark, "ts timestamp", [(timestamp,) for timestamp in timestamps]
    ).select(times.utc_date(ts), times.utc_month(ts), times.format_iso_timestamp(ts))
    assert [tuple(row.values()) for row in collect_dicts(actual_df)] == [
        (timestamp.date(), timestamp.date().replace(day=1), timestamp.isoformat())
        for timestamp in timestamps
    ]


def test_parses_only_iso_dates_and_timestamps(spark):
    valid = [
        "2024-02-29",
        "2024-03-10T02:30:00",
        "2024-01-01T00:00:00.5Z",
        "2024-01-01T23:59:59.000001",
    ]
    valid += [
        "2024-01-01T00:00:00+05:45",
        "2024-01-01T00:00:00-00:30",
        "2024-01-01T00:00:00.25+23:59",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2023-02-29",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "T00:00:00",
        "today",
    ]
    invalid += [
        "2024-01-01Z",
        "2024-01-01 00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "0000-01-01",
    ]
    invalid += [
        "2024-01-01T00:00",
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00+0100",
        "２０２４-01-01",
    ]
    parsed_df = create_df(
        spark, "text string", [(text,) for text in valid + invalid]
    ).select(unix_micros(times.parse_instant(col("text"))).alias("micros"))
    assert [row["micros"] for row in collect_dicts(parsed_df)] == [
        *map(times.epoch_micros, valid),
        *[None] * len(invalid),
    ]


def test_counts_weekdays_in_inclusive_range(spark):
    start_dates = [date(1969, 12, 22) + timedelta(offset) for offset in range(16)]
    date_ranges = [
        (start, start + timedelta(length))
        for start in start_dates
        for length in range(16)
    ]
    counts_df = create_df(spark, "first date, last date", date_ranges).select(
        times.count_weekdays(col("first"), col("last")).alias("n")
    )
    assert [row["n"] for row in collect_dicts(counts_df)] == [
        sum((start + timedelta(i)).weekday() < 5 for i in range((end - start).days + 1))
        for start, end in date_ranges
    ]


def test_range_shares_exactly_one_block_with_each_contained_number(spark):
    numbers = [*range(1, 35), 2**40 - 1, 2**40, 2**40 + 5]
    ranges = [
        (start, stop) for start in numbers for stop in [*numbers, 2**41] if start < stop
    ]
    blocks_df = create_df(spark, "start bigint, stop bigint", ranges).withColumns(
        {
            "within": blocks.split_range_into_blocks(col("start"), col("stop")),
            "around": blocks.blocks_containing(col("start")),
        }
    )
    rows = collect_dicts(blocks_df)
    containing_blocks = {row["start"]: row["around"] for row in rows}
    for row in rows:
        for number in numbers:
            shared_count = sum(
                block in row["within"] for block in containing_blocks[number]
            )
            assert shared_count == (row["start"] <= number < row["stop"])
