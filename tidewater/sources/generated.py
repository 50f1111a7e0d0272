"""Generated inputs: literal rows, numbered sequences and the rate source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_elements(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    """A bounded input of literal records (tests and small lookups)."""
    return spark.createDataFrame(list(rows), schema)


def numbered(spark: SparkSession, count: int, prefix: str = "number", partitions: int | None = None) -> DataFrame:
    """``prefix + i`` for i in 0..count-1; each partition takes a contiguous range of indexes."""
    ids = spark.range(0, count, 1, partitions) if partitions else spark.range(0, count)
    return ids.select(F.col("id").alias("index"), F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int, prefix: str = "ces", partitions: int | None = None) -> DataFrame:
    """An endless stream of ``prefix + i`` at a capped rate (Spark's rate source)."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load().select(
        F.col("value").alias("index"),
        F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"),
        F.col("timestamp"),
    )


def rate_micro_batch_stream(spark: SparkSession, rows_per_batch: int, prefix: str = "ces") -> DataFrame:
    """Like ``rate_stream`` but a fixed number of rows per micro-batch, for repeatable runs."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .load()
        .select(F.col("value").alias("index"), F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"))
    )
