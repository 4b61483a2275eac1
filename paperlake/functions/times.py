"""Timestamp and calendar helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_like,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    upper,
    when,
    year,
)

# Feed timestamp format. Fields may be unpadded, and a single-digit day may be space-padded.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-(?:\d\d?| \d)[Tt]\d\d?:\d\d?:\d\d?[Zz]\z"
SECONDS_PER_DAY = 86_400


def parse_feed_timestamp(text: Column | str) -> Column:
    """Parse a feed timestamp, returning null for any other format or an invalid date."""
    ts = upper(replace(text, lit(" "))).try_cast("timestamp")
    return when(regexp_like(text, lit(TIME_PATTERN)), ts)


def format_feed_timestamp(ts: Column | str) -> Column:
    """Format a timestamp in the feed's format, e.g. 2024-01-08T07:01:02Z."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def format_minute(ts: Column | str) -> Column:
    """Format a timestamp as yyyyMMddHHmm, as used for the bounds of a feed search."""
    return translate(substring(format_feed_timestamp(ts), 1, 16), "-T:", "")


def minute_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_seconds(floor(unix_seconds(ts) / 60) * 60)


def to_utc_date(ts: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_utc_date(ts), "month")


def quarter_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's quarter."""
    return trunc(to_utc_date(ts), "quarter")


def format_year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring(date_col.cast("string"), 1, 7)


def year_month(ts: Column | str) -> Column:
    """Format a timestamp as yyyy-MM."""
    return format_year_month(to_utc_date(ts))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from start to end, rounded toward negative infinity."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime job parameter to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)
