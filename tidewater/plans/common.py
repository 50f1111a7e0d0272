"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms_from_seconds
from tidewater.operators.events import with_event_time
from tidewater.operators.lines import parse_sensor_line, valid
from tidewater.session import prepare
from tidewater.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, base_dir, n) for n in names]


def timed_readings(readings: DataFrame, as_instant: bool = True) -> DataFrame:
    """Readings whose ts is a plain integer, with ``event_s`` and ``event_ms``.

    Jobs that return timestamps take only times that a timestamp can hold;
    watermarks and integer results take every 64-bit time (``as_instant=False``).
    """
    return with_event_time(readings, "ts", as_instant=as_instant)


def sensor_feed(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("feed") == F.lit("sensor"))


def parsed_sensor_lines(lines: DataFrame, min_fields: int = 2, as_instant: bool = True) -> DataFrame:
    """Valid sensor-feed lines as (seq, arrived_at, sensor_id, event_s, event_ms, vc)."""
    parsed = valid(parse_sensor_line(sensor_feed(lines), "line", min_fields, as_instant))
    return parsed.select(
        "seq", "arrived_at", "sensor_id", "event_s", epoch_ms_from_seconds("event_s").alias("event_ms"), "vc"
    )


def ts_seconds(col: str) -> F.Column:
    return F.timestamp_seconds(F.col(col))
