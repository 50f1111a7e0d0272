"""Routing, expanding and repartitioning rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match_route(routes: Sequence[tuple[str, Column]], default: str) -> Column:
    """Name of the first route whose condition holds, else ``default``.

    Routes are exclusive and cover every row, so splitting by this column
    loses and repeats nothing.
    """
    expr = None
    for name, cond in routes:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def expand_by_case(cases: Sequence[tuple[Column, Sequence[Column]]]) -> Column:
    """An array of output values chosen by the first matching case; empty otherwise.

    Exploding it filters and expands in one step, like a flat map.
    """
    expr = None
    for cond, values in cases:
        arr = F.array(*values)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def partition_by_value(df: DataFrame, partition: Column, num_partitions: int) -> DataFrame:
    """Place each row in the partition its integer column names (0-based).

    ``repartitionById`` uses the value itself as the partition id, where a
    hash repartition could put different values in one partition.
    """
    return df.withColumn("_tw_pid", partition).repartitionById(num_partitions, "_tw_pid").drop("_tw_pid")


def co_locate(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by key so all rows of one key share a partition."""
    cols = [F.col(k) for k in keys]
    return df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)
