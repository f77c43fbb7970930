"""Epoch-based batch and period indexing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

BATCH_MS = 1000
MICROS_PER_MILLI = 1000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer ceiling division. The divisor must be positive."""
    return floor_div(dividend - 1, divisor) + 1


def batch_index(timestamp: Column | str, batch_ms: int = BATCH_MS) -> Column:
    """Return the index of the fixed-length batch containing the timestamp."""
    return floor_div(unix_millis(timestamp), batch_ms)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp."""
    return floor_div(unix_seconds(timestamp), period_seconds)


def period_start(period: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its `period_index`."""
    return timestamp_seconds(period * period_seconds)


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_index(timestamp, period_seconds), period_seconds)


def windows_covering_pane(pane: Column, panes_per_window: int) -> Column:
    """Return the sliding windows containing a pane, each identified by its first pane index."""
    return sequence(pane - (panes_per_window - 1), pane)


def count_panes(window_seconds: int, slide_seconds: int) -> int:
    """Return the number of panes in a sliding window. Each pane spans one slide interval."""
    if not 0 < slide_seconds <= window_seconds or window_seconds % slide_seconds:
        raise ValueError("a window's length must be a positive multiple of its slide")
    return window_seconds // slide_seconds
