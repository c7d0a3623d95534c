"""Arithmetic on epoch milliseconds, independent of the session time zone.

Producer clocks are unreliable, so every expression handles any 64-bit timestamp without overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    try_subtract,
    unix_millis,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", _to_column(dividend), lit(divisor))


def truncate_time(timestamp: Column | str, width_ms: int) -> Column:
    """Truncate a timestamp toward zero to a multiple of ``width_ms``, so -1 and 1 both give 0."""
    return _to_column(timestamp) - _to_column(timestamp) % width_ms


def truncate_to_hour(timestamp: Column | str = "adjusted_timestamp") -> Column:
    """Truncate a timestamp to its reporting hour, aliased as ``timestamp_hour``."""
    return truncate_time(timestamp, HOUR_MS).alias("timestamp_hour")


def truncate_to_day(timestamp: Column | str = "adjusted_timestamp") -> Column:
    """Truncate a timestamp to its reporting day, aliased as ``timestamp_day``."""
    return truncate_time(timestamp, DAY_MS).alias("timestamp_day")


def time_slot_index(timestamp: Column | str, width_ms: int) -> Column:
    """Return the index of the epoch-aligned slot that contains a timestamp.

    Unlike with :func:`truncate_time`, every slot is exactly ``width_ms`` wide, even around zero.
    """
    return int_div(timestamp, width_ms) - (_to_column(timestamp) % width_ms < 0).cast(
        "bigint"
    )


def gap_exceeds(earlier: Column | str, later: Column | str, gap_ms: int) -> Column:
    """Check whether ``later`` is more than ``gap_ms`` after ``earlier``; true if either is null."""
    return coalesce(try_subtract(later, earlier) > gap_ms, lit(True))


def arrival_ms() -> Column:
    """Return a message's broker arrival time in epoch milliseconds, aliased as ``arrival``."""
    return unix_millis("msg_timestamp").alias("arrival")
