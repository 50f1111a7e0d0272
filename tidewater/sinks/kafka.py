"""Kafka output. Needs the ``spark-sql-kafka`` connector on the classpath.

Records are DataFrames with ``key`` and ``value`` (binary) and optional
``headers``; the writer adds the topic. Spark's Kafka sink delivers at least
once: a retried batch may write a record again, so every record of a line
carries the line's ``seq`` as a header for readers to drop repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def seq_header() -> Column:
    """Record headers with the ``seq`` column as decimal text."""
    return F.array(F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value")))


def sink_records(df: DataFrame) -> DataFrame:
    """The columns that the Kafka sink takes; ``seq`` becomes a header unless there are headers."""
    if "seq" in df.columns and "headers" not in df.columns:
        df = df.withColumn("headers", seq_header())
    cols = [c for c in ("key", "value", "headers", "partition") if c in df.columns]
    return df.select(*cols)


def write_kafka(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    writer = sink_records(df).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def start_kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint_dir: str,
                       processing_time: str | None = "1 second",
                       options: dict[str, str] | None = None) -> StreamingQuery:
    writer = (
        sink_records(df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
