"""Dropping repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.parts import dealt


def keep_first_arrival(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value, unchanged.

    ``min_by`` over a struct of the row aggregates map-side first, so only one
    candidate per key and partition crosses the shuffle.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*cols)


def drop_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Collapse rows that share ``identity``; such rows are known to be copies.

    Most rows have no copy, so they are dealt out before they are compared:
    no task remembers every row that it reads.
    """
    return dealt(df, *identity).dropDuplicates(list(identity))
