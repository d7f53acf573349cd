"""Time expressions: epoch-aligned tumbling windows on millisecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch (sub-millisecond parts are dropped)."""
    return F.unix_millis(ts)


def window_start_ms(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window holding ``ts``."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def window_start(ts: Column, size_ms: int) -> Column:
    return F.timestamp_millis(window_start_ms(ts, size_ms))


def window_end(ts: Column, size_ms: int) -> Column:
    return F.timestamp_millis(window_start_ms(ts, size_ms) + F.lit(size_ms))


def plus_ms(ts: Column, ms: int) -> Column:
    """``ts`` shifted by a whole number of milliseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ms * 1000))
