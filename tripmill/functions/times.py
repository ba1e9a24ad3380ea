"""Column functions for wall-clock timestamps.

Timestamps are ``timestamp_ntz`` and are handled with casts and intervals only. ``to_timestamp``, ``date_format`` and
``timestamp_diff`` use the session time zone and would shift timestamps that fall in a daylight saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six-hour time-of-day buckets, starting at midnight.
TIME_BUCKETS = ("night", "morning", "afternoon", "evening")

_WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}++"
_SUBMITTED_TIME_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d?-\d\d?{_WHITE_SPACE_PATTERN}\d\d?:\d\d?:\d\d?\z"
)


def parse_trip_time(text: Column) -> Column:
    """Parse ``year-month-day hour:minute:second``, returning null for other formats and invalid timestamps."""
    normalized = F.regexp_replace(text, _WHITE_SPACE_PATTERN, " ")
    parsed = F.coalesce(
        text.try_cast("timestamp_ntz"), normalized.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_SUBMITTED_TIME_PATTERN), parsed)


def time_bucket(time: Column) -> Column:
    """Return the time-of-day bucket: night, morning, afternoon or evening."""
    return F.get(F.lit(list(TIME_BUCKETS)), (F.hour(time) / 6).cast("int"))


def day_of(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def week_of(time: Column) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(time.cast("date"), "week")


def epoch_seconds(time: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("interval 1 microsecond"))


def in_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(instant) * F.expr(
        "interval 1 microsecond"
    )


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same timestamp."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
