"""UTC date arithmetic and formatting, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import reusable

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
_CLOCK_UNITS = [(DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND)]

# ISO-8601 in its extended (2024-03-01T02:00:00) and basic (20240301T020000) forms.
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_TIMESTAMP_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_UTC_OFFSET_PATTERN})?)?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def shift(time: Column, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``. A day is always 24 hours, even across DST transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def time_bucket_offset(time: Column, width: timedelta) -> Column:
    """Return the offset of ``time`` from the start of its time bucket, in microseconds."""
    return F.pmod(F.unix_micros(time), F.lit(to_micros(width)))


def slot(time: Column, width: timedelta) -> Column:
    """Return the bucket index of ``time``, counting buckets of size ``width`` from the Unix epoch."""
    return F.call_function(
        "div",
        F.unix_micros(time) - time_bucket_offset(time, width),
        F.lit(to_micros(width)),
    )


def time_bucket_start(time: Column, width: timedelta) -> Column:
    """Truncate ``time`` to the start of its time bucket."""
    return F.timestamp_micros(F.unix_micros(time) - time_bucket_offset(time, width))


@reusable
def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(time, DAY).cast("int"))


@reusable
def next_midnight(time: Column) -> Column:
    """Return the date of the first UTC midnight at or after ``time``."""
    return utc_day(shift(time, DAY - timedelta(microseconds=1)))


@reusable
def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. ``2024-03-01T02:04:05.000000``."""
    parts = [
        F.floor(time_bucket_offset(time, parent_unit) / to_micros(unit))
        for parent_unit, unit in _CLOCK_UNITS
    ]
    time_of_day = F.format_string(
        "T%02d:%02d:%02d.%06d", *parts, time_bucket_offset(time, SECOND)
    )
    return F.concat(utc_day(time).cast("string"), time_of_day)


@reusable
def name_stamp(time: Column) -> Column:
    """Format a timestamp in UTC for use in object names, e.g. ``20240301_020405``."""
    return F.translate(F.substring_index(iso_text(time), ".", 1), "T-:", "_")


@reusable
def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    defaults = ["", "", "", "00", "00", "00", "0", "Z"]
    parts = [
        F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate(defaults, start=1)
    ]
    normalized = (
        F.when(text.rlike(rf"{_FULL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_FULL_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            F.format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts),
        )
    )
    return normalized.try_cast("timestamp_ltz")
