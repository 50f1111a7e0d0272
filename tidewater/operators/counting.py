"""Count windows: windows cut by a key's row count instead of time.

Rows are first numbered within their key in arrival order (distributed for
hot keys by ``scans.keyed_row_number``). A sliding count window then becomes
an ordinary grouping: every row is sent to the few outputs it belongs to, and
each output groups at most ``size`` rows, so no group can grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_window_sliding(
    numbered: DataFrame,
    keys: Sequence[str],
    row_no: str,
    item: str,
    size: int,
    slide: int,
    out_no: str = "row_no",
    out_items: str = "items",
) -> DataFrame:
    """On every ``slide``-th row of a key, the key's last ``size`` items (fewer at the start).

    Items are listed in row order. Output ``k`` exists only when the key has
    a row ``k``.
    """
    r = F.col(row_no)
    # The outputs a row feeds: multiples of ``slide`` in [r, r + size - 1].
    first = r + F.pmod(F.lit(slide) - F.pmod(r, F.lit(slide)), F.lit(slide))
    targets = F.sequence(first.cast("long"), (r + F.lit(size - 1)).cast("long"), F.lit(slide).cast("long"))
    fanned = numbered.select(
        *keys, r.alias("_r"), F.col(item).alias("_item"), F.explode(
            F.when(first <= r + F.lit(size - 1), targets).otherwise(F.array().cast("array<long>"))
        ).alias(out_no)
    )
    grouped = fanned.groupBy(*keys, out_no).agg(
        F.sort_array(F.collect_list(F.struct("_r", "_item"))).alias("_rows"), F.max("_r").alias("_last")
    )
    return grouped.where(F.col("_last") == F.col(out_no)).select(
        *keys, out_no, F.transform("_rows", lambda x: x["_item"]).alias(out_items)
    )


def count_window_tumbling(
    numbered: DataFrame,
    keys: Sequence[str],
    row_no: str,
    item: str,
    size: int,
    out_no: str = "group_no",
    out_items: str = "items",
) -> DataFrame:
    """Disjoint groups of ``size`` rows per key; an incomplete last group never fires."""
    group = F.floor((F.col(row_no) - F.lit(1)) / F.lit(size)).cast("long") + F.lit(1)
    grouped = numbered.groupBy(*keys, group.alias(out_no)).agg(
        F.sort_array(F.collect_list(F.struct(F.col(row_no).alias("_r"), F.col(item).alias("_item")))).alias("_rows")
    )
    return grouped.where(F.size("_rows") == F.lit(size)).select(
        *keys, out_no, F.transform("_rows", lambda x: x["_item"]).alias(out_items)
    )
