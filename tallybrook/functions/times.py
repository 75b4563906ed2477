"""Processing time, and arithmetic on TIMESTAMP_NTZ columns that hold UTC values.

``date_trunc``, ``timestampdiff`` and casts convert through the session time zone, and return wrong results
during a daylight saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybrook.functions.numbers import floor_to_multiple

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
_YEAR_2100_MS = 4_102_444_800_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def processing_time() -> Column:
    """Return the current timestamp truncated to milliseconds, evaluated once per query or micro-batch."""
    return F.date_trunc("millisecond", F.current_timestamp())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    seconds = F.unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    return F.expr(_EPOCH) + seconds.cast("interval second")


def epoch_micros(timestamp: Column) -> Column:
    elapsed = timestamp - F.expr(_EPOCH)
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return _floor_divide(epoch_micros(timestamp), 1000)


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.hour(timestamp).cast(
        "interval hour"
    )


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(_floor_divide(millis, DAY_MS).cast("int"))


def is_plausible_millis(millis: Column) -> Column:
    """Check that epoch milliseconds fall in the years 1970 to 2099. Values in the wrong unit usually do not."""
    return (millis >= 0) & (millis < _YEAR_2100_MS)


def _floor_divide(number: Column, divisor: int) -> Column:
    return F.call_function("div", floor_to_multiple(number, divisor), F.lit(divisor))
