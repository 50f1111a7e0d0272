"""Top-N per group and its text report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, out: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    A ``row_number`` filter lets Spark insert a group limit before and after
    the shuffle, so each group ships at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= F.lit(n))


def most_frequent(
    counts: DataFrame, group_cols: Sequence[str], value: str, count: str, n: int, out: str = "rank"
) -> DataFrame:
    """The ``n`` values with the highest count per group; ties go to the smaller value."""
    return top_n(counts, group_cols, [F.col(count).desc(), F.col(value).asc()], n, out)


def report_blocks(
    ranked: DataFrame, group_cols: Sequence[str], rank: str, line: Column, header: Column, out: str = "report"
) -> DataFrame:
    """One text block per group: a header line, then one line per ranked entry.

    Lines end with a single line feed; entries appear in rank order.
    """
    entries = ranked.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l")))).alias("_entries"),
        F.first(header).alias("_header"),
    )
    body = F.array_join(F.transform("_entries", lambda e: e["l"]), "")
    return entries.select(*group_cols, F.concat(F.col("_header"), body).alias(out))
