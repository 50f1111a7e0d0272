"""Per-row watermarks and lateness classes over an arrival-ordered log.

A streaming engine moves its watermark as rows arrive: after each row it is
the largest event time seen so far minus the out-of-order delay, minus one
millisecond. Replayed over a stored log, every row can be labelled with the
watermark it met on arrival, which makes late-data handling exact and
repeatable in batch. The watermark spans all keys, so it is a global prefix
max; ``scans.running_max_before`` keeps that distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, Buckets, running_max_before

ON_TIME = "on_time"
REFIRE = "refire"
LATE = "late"


def with_arrival_watermark(
    df: DataFrame,
    event_ms: str,
    order_cols: Sequence[str | Column],
    order_value: Column,
    delay_ms: int,
    out: str = "watermark_ms",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Label rows with ``max(event_ms of earlier arrivals) - delay_ms - 1``.

    Null stands for minus infinity: no earlier row had an event time.
    ``buckets`` may be planned from a cheaper source of the same order
    values, such as the raw table before parsing.
    """
    scanned = running_max_before(
        df, {"_tw_prev_max": F.col(event_ms)}, order_cols, order_value, rows_per_bucket, buckets
    )
    return scanned.withColumn(out, F.col("_tw_prev_max") - F.lit(delay_ms + 1)).drop("_tw_prev_max")


def with_two_sided_watermark(
    df: DataFrame,
    side: str,
    left_value: str,
    event_ms: str,
    order_cols: Sequence[str | Column],
    order_value: Column,
    delay_ms: int,
    out: str = "watermark_ms",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Watermark of a two-input operator over an interleaved log.

    Each input keeps its own watermark; the operator's is the smaller of the
    two, and stays at minus infinity (null) until both inputs have had a row.
    ``side`` holds ``left_value`` for rows of the first input.
    """
    is_left = F.col(side) == F.lit(left_value)
    scanned = running_max_before(
        df,
        {
            "_tw_left_max": F.when(is_left, F.col(event_ms)),
            "_tw_right_max": F.when(~is_left, F.col(event_ms)),
        },
        order_cols,
        order_value,
        rows_per_bucket,
        buckets,
    )
    both = F.col("_tw_left_max").isNotNull() & F.col("_tw_right_max").isNotNull()
    watermark = F.when(both, F.least("_tw_left_max", "_tw_right_max") - F.lit(delay_ms + 1))
    return scanned.withColumn(out, watermark).drop("_tw_left_max", "_tw_right_max")


def window_closed(watermark_ms: Column, window_end_ms: Column) -> Column:
    """True when the window had already fired when the row arrived.

    An event-time window ``[start, end)`` fires once the watermark reaches
    ``end - 1``; a null watermark never closes anything.
    """
    return F.coalesce(watermark_ms >= window_end_ms - F.lit(1), F.lit(False))


def lateness_class(watermark_ms: Column, window_end_ms: Column, allowed_lateness_ms: int) -> Column:
    """``on_time`` before the window fires, ``refire`` while it is kept for
    allowed lateness, ``late`` after it has been discarded."""
    closes = window_end_ms - F.lit(1)
    return (
        F.when(watermark_ms.isNull() | (watermark_ms < closes), F.lit(ON_TIME))
        .when(watermark_ms < closes + F.lit(allowed_lateness_ms), F.lit(REFIRE))
        .otherwise(F.lit(LATE))
    )
