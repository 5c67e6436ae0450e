"""Departure-time expressions: parsing RFC 3339 text, epoch seconds, rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with a T separator, optional fraction of up to nine
# digits, and a Z or +hh:mm / -hh:mm offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# Rendering styles: whole seconds with Z, or six fraction digits with +00:00.
WHOLE_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def parse_instant(text: Column) -> Column:
    """Parse RFC 3339 text to a timestamp, cut to the microsecond.

    Text that is not RFC 3339 (``soon``, empty, a date alone, impossible dates)
    gives null instead of failing, so one bad record never stops a job.
    """
    return F.when(text.rlike(RFC3339_PATTERN), F.try_to_timestamp(text))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounding down."""
    return F.unix_seconds(ts)


def delay_minutes(actual: Column, scheduled: Column) -> Column:
    """Signed departure delay in minutes.

    Each instant is cut to whole epoch seconds before subtracting, so
    10:00:00.9 to 10:01:00.1 is exactly one minute. Null if either is null.
    """
    return (epoch_seconds(actual) - epoch_seconds(scheduled)) / F.lit(60)


def to_utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def format_rfc3339(ts: Column, style: str = "micros") -> Column:
    """Render an instant in UTC as RFC 3339 text.

    ``style="micros"`` gives ``2026-03-01T10:00:00.000000+00:00``;
    ``style="seconds"`` gives ``2026-03-01T10:00:00Z``.
    """
    pattern = {"micros": MICROS_FORMAT, "seconds": WHOLE_SECONDS_FORMAT}[style]
    return F.date_format(to_utc_wall_clock(ts), pattern)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(to_utc_wall_clock(ts))
