"""How many tasks share the rows of a grouping, a sort or a window."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` together, in as many parts as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution joins small parts by their compressed size. Short rows
    of many keys take 20 times that in memory once sorted or grouped, so a task
    would need much more than it seems. Parts with a given number stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
