"""Exact quantiles from counted values.

Rows are counted per value first, so what is ordered afterwards is the list of
different values of a key, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import whole_units


def _reached(upto: Column, total: Column, share: tuple[int, int]) -> Column:
    """Whether ``upto`` of ``total`` rows are at least the share ``(3, 4)``, three quarters."""
    return upto * F.lit(share[1]) >= total * F.lit(share[0])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Per key and name in ``shares``, the smallest value that this share of its rows doesn't exceed.

    Rows with a null value don't count; keys without any other row are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"_upto": F.sum("_n").over(upto), "_total": F.sum("_n").over(whole)})
    found = [F.min(F.when(_reached(F.col("_upto"), F.col("_total"), share), F.col(value))).alias(name) for name, share in shares.items()]
    return placed.groupBy(*keys).agg(*found)


def time_quantile(df: DataFrame, seconds: str, share: tuple[int, int], block_s: int = 3600) -> int | None:
    """The smallest time that this share of all rows doesn't exceed, or None without rows.

    One ordered pass over the blocks of time finds the block that holds it, a
    second one over the seconds of that block the time itself.
    """
    blocks = df.where(F.col(seconds).isNotNull()).withColumn("_block", whole_units(seconds, block_s))

    def first_reached(rows: DataFrame, by: str, before: int, total: int | None):
        counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
        all_rows = F.sum("_n").over(Window.partitionBy()) if total is None else F.lit(total)
        running = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = counts.select(by, "_n", (F.sum("_n").over(running) + F.lit(before)).alias("_upto"), all_rows.alias("_total"))
        return placed.where(_reached(F.col("_upto"), F.col("_total"), share)).orderBy(by).first()

    block = first_reached(blocks, "_block", 0, None)
    if block is None:
        return None
    inside = blocks.where(F.col("_block") == F.lit(block["_block"]))
    return first_reached(inside, seconds, block["_upto"] - block["_n"], block["_total"])[seconds]
