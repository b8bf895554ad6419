"""UTC calendar arithmetic and ISO 8601 parsing and formatting."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    least,
    left,
    lit,
    overlay,
    pmod,
    rpad,
    rtrim,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tickvault.functions.numbers import floor_div

Instant = str | datetime

MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(T{_HOUR_MINUTE}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def instant_or_now(moment: Instant | None) -> Instant:
    """Return the given instant, defaulting to the current UTC time."""
    return moment or datetime.now(UTC)


def epoch_micros(moment: Instant) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return (parsed - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: Instant) -> Column:
    """Return a timestamp literal for a datetime or ISO 8601 string. Naive values are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(moment)))


def epoch_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp as days since 1970-01-01."""
    return floor_div(unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(ts))


def utc_month(ts: Column) -> Column:
    """Return the first date of the UTC month of a timestamp."""
    return trunc(utc_date(ts), "month")


def count_weekdays(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        days_since_monday = day + 3  # Epoch day 0 is a Thursday.
        return 5 * floor_div(days_since_monday, 7) + least(
            pmod(days_since_monday, lit(7)), lit(5)
        )

    count = count_weekdays_before(unix_date(end_date) + 1) - count_weekdays_before(
        unix_date(start_date)
    )
    return count.cast("int")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date (as midnight UTC) or timestamp; return null for anything else.

    Spark's cast is too lenient for requests: it accepts a year or time alone, and time zone names.
    """
    length = F.length(text)
    has_offset = (length > 10) & substring(text, -6, 1).isin("+", "-")
    local_time = (
        when(length == 10, concat(text, lit("T00:00:00")))
        .when(has_offset, left(text, length - 6))
        .otherwise(rtrim(text, lit("Z")))
    )
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    local_as_utc = concat(local_time, lit("Z")).try_cast("timestamp")
    # A direct cast is faster than manual parsing, but does not support offsets beyond 18 hours.
    parsed = when(
        has_offset, coalesce(text.try_cast("timestamp"), local_as_utc - offset)
    ).otherwise(local_as_utc)
    return when(text.rlike(_ISO_INSTANT_PATTERN), parsed)


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss[.ffffff]+00:00``, omitting a zero fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")
    has_fraction = pmod(unix_micros(ts), lit(1_000_000)) != 0
    padded = rpad(utc_string, when(has_fraction, 26).otherwise(19), "0")
    return concat(overlay(padded, lit("T"), 11), lit("+00:00"))
