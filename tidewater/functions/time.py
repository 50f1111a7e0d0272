"""Event-time arithmetic on epoch integers.

Window assignment runs on integer epoch values (``start = t - pmod(t, size)``),
which is exact for negative times and stays inside whole-stage codegen; values
become timestamps only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second whose microsecond value still fits a 64-bit timestamp.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854
# The same for milliseconds, less some days so that windows and delays can be added.
MAX_MILLIS_SECONDS = 9_223_372_036_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def representable_seconds(seconds: Column | str) -> Column:
    """The seconds value when Spark can hold it as a timestamp, else null."""
    s = _c(seconds)
    return F.when(s.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), s)


def in_calendar(seconds: Column | str, window_s: int = 0) -> Column:
    """Whether timestamps can hold this time and the bounds of any window of ``window_s`` around it."""
    return _c(seconds).between(window_s - MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS - window_s)


def epoch_ms_from_seconds(seconds: Column | str) -> Column:
    """Milliseconds of any 64-bit second; a time too far off for that counts as the farthest that fits."""
    s = _c(seconds)
    return F.when(s.between(-MAX_MILLIS_SECONDS, MAX_MILLIS_SECONDS), s).otherwise(F.signum(s).cast("long") * MAX_MILLIS_SECONDS) * F.lit(1000)


def ms_between(later: Column, earlier: Column) -> Column:
    """``later - earlier``, or the nearest 64-bit number where it doesn't fit; null if either is null."""
    farthest = F.when(later > earlier, F.lit((1 << 63) - 1)).when(later < earlier, F.lit(-(1 << 63)))
    return F.coalesce(F.try_subtract(later, earlier), farthest)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_c(seconds))


def window_start(t: Column | str, size: int, offset: int = 0) -> Column:
    """Epoch-aligned start of the tumbling window of ``size`` units holding ``t``."""
    c = _c(t)
    if offset:
        return c - F.pmod(c - F.lit(offset), F.lit(size))
    return c - F.pmod(c, F.lit(size))


def whole_units(t: Column | str, size: int) -> Column:
    """``t / size`` rounded down, exact for every 64-bit integer."""
    c = _c(t)
    quotient = F.call_function("div", c, F.lit(size))
    return F.when(F.pmod(c, F.lit(size)) == 0, quotient).otherwise(quotient - F.when(c < 0, 1).otherwise(0))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_c(ts))


def format_utc(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant; the session zone must be UTC (see ``session.prepare``)."""
    return F.date_format(_c(ts), pattern)
