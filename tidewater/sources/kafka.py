"""Kafka input. Needs the ``spark-sql-kafka`` connector on the classpath.

Both sensor topics are read from the earliest offset under a consumer group
id; values are decoded as UTF-8 text downstream (see ``plans.kafka``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def kafka_options(servers: str, topics: list[str], group_id: str | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_kafka(spark: SparkSession, servers: str, topics: list[str], group_id: str | None = None,
               starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Records as (topic, partition, offset, kafka_ts, key, value)."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka")
    for k, v in kafka_options(servers, topics, group_id, starting_offsets).items():
        reader = reader.option(k, v)
    records = reader.load()
    return records.select("topic", "partition", "offset", records["timestamp"].alias("kafka_ts"), "key", "value")
