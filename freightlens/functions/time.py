"""Durations and calendar fields.

Calendar fields are derived from epoch seconds, so they are UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark numbers the weekdays from Sunday (1) to Saturday (7).
WEEKEND_DAYS = (1, 7)

_ZONED_ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_MISSING_SECONDS_PATTERN = r"(T\d\d:\d\d)(?=[Z+-])"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in hours."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return F.pmod(period_number(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def iso_week(date_col: Column | str) -> Column:
    """Format a date as its ISO week-year and week, e.g. 2024-12-30 becomes ``2025-01``."""
    week = F.lpad(F.weekofyear(date_col).cast("string"), 2, "0")
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), date_col).cast("string"), F.lit("-"), week
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit zone offset; return null for anything else."""
    with_seconds = F.regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(_ZONED_ISO_8601), parsed)
