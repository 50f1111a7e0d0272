"""Per-key deadline timers, evaluated exactly over a stored log.

A timer service fires a key's deadline once the clock (a watermark, or the
ingest clock) reaches it; registering an identical deadline on the same key
merges with the pending one. Over a finished log the question "which
deadlines fired, and how often" has a closed form, computed here with joins,
grouping and a window over each (key, deadline) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fired_by_final_watermark(
    registrations: DataFrame, keys: Sequence[str], deadline: str, final_watermark: Column
) -> DataFrame:
    """Distinct (key, deadline) pairs at or below the final watermark.

    A deadline registered again after it fired merges into the same output
    row, since identical timers on one key fire at most once per pending
    period and a later registration of a passed deadline is already due.
    """
    return (
        registrations.select(*keys, deadline)
        .where(F.col(deadline) <= final_watermark)
        .distinct()
    )


def set_delete_fire_counts(
    requests: DataFrame,
    keys: Sequence[str],
    deadline: str,
    action: str,
    clock: str,
    order_cols: Sequence[str],
    set_value: str = "set",
    delete_value: str = "delete",
    out: str = "fires",
    deadline_on_clock: Column | None = None,
) -> DataFrame:
    """How often each (key, deadline) fired under a stream of set and delete requests.

    Requests of one (key, deadline) are applied in ``order_cols`` order on
    the ``clock`` (epoch ms). Before each request a pending deadline that is
    due fires; ``set`` makes it pending, or fires at once when already due;
    ``delete`` cancels it. A deadline still pending after the last request
    fires at the end. Only the previous request matters for each step, so the
    count is a sum over adjacent pairs within the (key, deadline) group.
    ``deadline_on_clock`` expresses the deadline in the clock's unit when the
    two differ.
    """
    group = [*keys, deadline]
    w = Window.partitionBy(*group).orderBy(*order_cols)
    is_set = F.col(action) == F.lit(set_value)
    d = F.col(deadline) if deadline_on_clock is None else deadline_on_clock
    t = F.col(clock)
    pending_after = is_set & (d > t)
    staged = requests.withColumns(
        {
            "_pending": pending_after,
            "_prev_pending": F.lag(pending_after).over(w),
            "_is_last": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    fires_here = (
        F.when(is_set & (d <= t), F.lit(1)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("_prev_pending"), F.lit(False)) & (d <= t), F.lit(1)).otherwise(F.lit(0))
        + F.when(F.col("_is_last") & F.col("_pending"), F.lit(1)).otherwise(F.lit(0))
    )
    counted = staged.groupBy(*group).agg(F.sum(fires_here).cast("long").alias(out))
    return counted.where(F.col(out) > 0)
