"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_microseconds(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY))


def next_run_date(
    timestamp: Column | str, time_zone: str, run_time: timedelta
) -> Column:
    """Return the local date of the first daily run after a timestamp, using wall-clock time in ``time_zone``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    return utc_date(F.timestamp_micros(local_micros + to_microseconds(DAY - run_time)))
