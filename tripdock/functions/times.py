"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions keep ``timestamp_ntz`` semantics throughout.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, substring_index

from tripdock.schema import DROPOFF, PICKUP


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return col(PICKUP).cast("date")


def trip_duration_seconds() -> Column:
    """Return the time from pickup to dropoff, truncated to whole seconds."""
    return (col(DROPOFF) - col(PICKUP)).cast("bigint")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    date_str = timestamp.cast("date").cast("string")
    return substring_index(date_str, "-", 2)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
