"""Landed feed tables, read as Parquet with fixed schemas.

Schemas are declared rather than inferred so that a job fails fast on a
changed landing format, and so that column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # Typed sensor records in arrival order.
    "readings": _schema(
        ("seq", LongType()),
        ("reading_id", LongType()),
        ("sensor_id", StringType()),
        ("ts", StringType()),
        ("vc", IntegerType()),
        ("arrived_at", TimestampType()),
    ),
    # Raw lines of the text feeds.
    "socket_lines": _schema(
        ("seq", LongType()),
        ("feed", StringType()),
        ("arrived_at", TimestampType()),
        ("line", StringType()),
    ),
    # One row per line of each landed text file.
    "text_files": _schema(
        ("path", StringType()),
        ("line_no", LongType()),
        ("line", StringType()),
        ("modified_at", TimestampType()),
    ),
    # Records as a Kafka consumer returns them.
    "kafka_records": _schema(
        ("topic", StringType()),
        ("partition", IntegerType()),
        ("offset", LongType()),
        ("kafka_ts", TimestampType()),
        ("key", BinaryType()),
        ("value", BinaryType()),
    ),
    # Pump actions joined against readings.
    "pump_events": _schema(
        ("event_seq", LongType()),
        ("sensor_id", StringType()),
        ("t", LongType()),
        ("v", IntegerType()),
        ("arrived_at", TimestampType()),
    ),
    # Descriptive tags per sensor.
    "sensor_tags": _schema(
        ("sensor_id", StringType()),
        ("tag", StringType()),
        ("weight", IntegerType()),
        ("added_at", TimestampType()),
    ),
    # Requests to set or delete per-sensor deadlines.
    "timer_requests": _schema(
        ("request_id", LongType()),
        ("sensor_id", StringType()),
        ("action", StringType()),
        ("deadline_ms", LongType()),
        ("arrived_at", TimestampType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
