"""Event time taken from a text field of epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_long
from tidewater.functions.time import epoch_ms_from_seconds, representable_seconds
from tidewater.operators.lines import keep_flagged


def with_event_time(
    df: DataFrame,
    seconds_text: Column | str,
    out_s: str = "event_s",
    out_ms: str = "event_ms",
    keep_untimed: bool = False,
    as_instant: bool = True,
) -> DataFrame:
    """Add the event time in epoch seconds and milliseconds.

    A row has an event time only when its text is a plain 64-bit integer and,
    with ``as_instant``, a timestamp can hold it. Other rows are dropped, unless
    ``keep_untimed`` keeps them with null times.
    """
    seconds = strict_long(seconds_text)
    if as_instant:
        seconds = representable_seconds(seconds)
    out = df.withColumn(out_s, seconds).withColumn(out_ms, epoch_ms_from_seconds(out_s))
    if keep_untimed:
        return out
    return keep_flagged(out.withColumn("_tw_timed", F.col(out_s).isNotNull()), "_tw_timed").drop("_tw_timed")


def with_event_time_from_long(
    df: DataFrame, seconds: Column | str, out_s: str = "event_s", out_ms: str = "event_ms", as_instant: bool = True
) -> DataFrame:
    """Same, for a column that is already an integer; nulls are dropped."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    if as_instant:
        s = representable_seconds(s)
    return df.withColumn(out_s, s).withColumn(out_ms, epoch_ms_from_seconds(out_s)).where(
        F.col(out_s).isNotNull()
    )
