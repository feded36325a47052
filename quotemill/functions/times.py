"""Date and event-time helpers. Quote times are epoch milliseconds, read as UTC regardless of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    localtimestamp,
    month,
    substring_index,
    trunc,
    year,
)

from quotemill.functions.exact import integer_divide
from quotemill.schemas import TIMESTAMP

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
_MAX_PARTITION_MS = (date(2200, 1, 1) - date(1970, 1, 1)).days * DAY_MS

# Maximum epoch offsets of Spark's date and timestamp types, minus one day of headroom for arithmetic.
DATE_RANGE_MS = (2**31 - 2) * DAY_MS
TIME_RANGE_MS = 2**63 // 1000 - DAY_MS


def time_bucket(epoch_ms: Column, width_ms: int) -> Column:
    """Return the index of the bucket containing ``epoch_ms``, counting buckets of ``width_ms`` from the epoch."""
    return integer_divide(epoch_ms, lit(width_ms)) - (epoch_ms % width_ms < 0).cast(
        "long"
    )


def elapsed_ms(start_ms: Column, end_ms: Column) -> Column:
    """Return the difference between two 64-bit timestamps as a decimal, since it can overflow a long."""
    return end_ms.cast("decimal(20,0)") - start_ms


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds within ``DATE_RANGE_MS`` to a UTC date."""
    return date_from_unix_date(time_bucket(epoch_ms, DAY_MS).cast("int"))


def filing_date(epoch_ms: Column) -> Column:
    """Return the UTC partition date for a timestamp.

    Out-of-range values, such as timestamps sent in microseconds, are clamped to a range of dates that Python can
    represent and whose partition names sort chronologically.
    """
    return utc_date(greatest(lit(0), least(epoch_ms, lit(_MAX_PARTITION_MS))))


def utc_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds within ``TIME_RANGE_MS`` to a timezone-naive UTC timestamp."""
    return lit("1970-01-01").cast(TIMESTAMP) + epoch_ms * expr(
        "INTERVAL '0.001' SECOND"
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_number(day: Column) -> Column:
    """Return a date's month as ``year * 100 + month``."""
    return year(day) * 100 + month(day)


def format_timestamp(timestamp: Column) -> Column:
    """Format a naive timestamp as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which shifts times in a DST gap."""
    return substring_index(timestamp.cast("string"), ".", 1)


def local_timestamp(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a naive timestamp, defaulting to the current second in the session time zone."""
    return (
        format_timestamp(localtimestamp()) if dt is None else lit(dt.isoformat(sep=" "))
    ).cast(TIMESTAMP)
