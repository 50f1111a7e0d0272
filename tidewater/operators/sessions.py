"""Session windows: per-key spans that merge when they overlap or touch.

Each row spans ``[start, end)``. Rows are first folded into granules of a
fixed width no larger than the shortest span: two rows of one granule are
closer than any span is long, so they always share a session. The ordered
gaps-and-islands pass then runs over granules rather than rows, which bounds
the work for a hot key by its time range instead of its row count.

Most granules hold few rows, so rows are dealt out before they are folded: a
task that reads the table remembers none of them. A session is written where
its last granule stands, from running totals, so sessions are not grouped again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.parts import dealt


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    granule: int,
    out_start: str = "session_start",
    out_end: str = "session_end",
    out_count: str = "row_count",
    rows: str | None = None,
) -> DataFrame:
    """One row per session with its earliest start, latest end and row count.

    ``start`` and ``end`` are integers in one unit; ``granule`` (same unit)
    must not exceed the shortest ``end - start`` of any row. Column ``rows``
    tells how many rows a span already stands for (default: one).
    """
    staged = df.select(*keys, start.alias("_s"), end.alias("_e"), (F.col(rows) if rows else F.lit(1)).alias("_n"))
    granule_start = F.col("_s") - F.pmod("_s", F.lit(granule))
    granules = dealt(staged.withColumn("_g", granule_start), *keys, "_g").groupBy(*keys, "_g").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n")
    )
    ordered = Window.partitionBy(*keys).orderBy("_s")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt(granules, *keys).select(
        *keys, "_s", "_n",
        F.max("_e").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_e").over(so_far).alias("_reach"),
        F.sum("_n").over(so_far).alias("_total"),
        F.lead("_s").over(ordered).alias("_next"),
    )
    opens = F.col("_before").isNull() | (F.col("_s") > F.col("_before"))
    closes = F.col("_next").isNull() | F.col("_reach").isNull() | (F.col("_next") > F.col("_reach"))
    # Starts and totals only grow, so the largest so far belongs to the session that is open.
    sessions = running.select(
        *keys, "_reach", "_total", closes.alias("_closes"),
        F.max(F.when(opens, F.col("_s"))).over(so_far).alias("_start"),
        F.max(F.when(opens, F.col("_total") - F.col("_n"))).over(so_far).alias("_earlier"),
    )
    return sessions.where("_closes").select(
        *keys, F.col("_start").alias(out_start), F.col("_reach").alias(out_end), (F.col("_total") - F.col("_earlier")).alias(out_count)
    )
