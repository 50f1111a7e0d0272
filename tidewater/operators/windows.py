"""Window assignment: tumbling and sliding, on event or ingest time.

Assignment is integer arithmetic on epoch values, so a tumbling window is a
projection and a sliding window an ``explode`` of a fixed, small array; both
stay in whole-stage codegen. ``pyspark.sql.functions.window`` is used by the
streaming jobs, where the watermark must see the window column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import micros, window_start

SECOND_US = 1_000_000


def tumbling_start(t: Column | str, size: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` units."""
    return window_start(t, size)


def sliding_starts(t: Column | str, size: int, slide: int) -> Column:
    """Starts of every window of ``size`` starting each ``slide`` units that holds ``t``.

    ``size`` must be a multiple of ``slide``; a row then lies in exactly
    ``size // slide`` windows.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(t, slide)
    return F.array(*[last - F.lit(i * slide) for i in range(size // slide - 1, -1, -1)])


def assign_sliding(df: DataFrame, t: str, size: int, slide: int, out: str = "window_start") -> DataFrame:
    """One row per (row, window) for sliding windows over integer time ``t``."""
    return df.withColumn(out, F.explode(sliding_starts(t, size, slide)))


def ingest_window_start_us(ts: Column | str, size_s: int) -> Column:
    """Tumbling window start, in epoch microseconds, of a timestamp column."""
    return window_start(micros(ts), size_s * SECOND_US)


def ingest_sliding_starts_us(ts: Column | str, size_s: int, slide_s: int) -> Column:
    return sliding_starts(micros(ts), size_s * SECOND_US, slide_s * SECOND_US)
