"""Row-level jobs over readings: projection, flat-map, keying, de-duplication,
running totals and tagging two streams into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_long
from tidewater.operators.dedup import keep_first_arrival
from tidewater.operators.routing import co_locate, expand_by_case
from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_running_sums
from tidewater.plans import sql
from tidewater.plans.common import load


def sensor_id_projection(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "sensor_id")


def sensor_flatmap_filter(readings: DataFrame) -> DataFrame:
    """``s1`` rows give their id, ``s2`` rows their id and ts, all others nothing."""
    sid = F.col("sensor_id")
    values = expand_by_case(
        [
            (sid == F.lit("s1"), [sid]),
            (sid == F.lit("s2"), [sid, F.col("ts")]),
        ]
    )
    return readings.select("seq", F.posexplode(values).alias("pos", "value"))


def key_by_partition(readings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Readings unchanged, hash-partitioned so each sensor's rows share a partition."""
    return co_locate(readings, ["sensor_id"], num_partitions)


def readings_redelivery_dedup(readings: DataFrame) -> DataFrame:
    """The first arrival (smallest seq) of every producer record id."""
    return keep_first_arrival(readings, ["reading_id"], "seq")


def sensor_running_level_sum(readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each reading with its sensor's running 64-bit total of vc in arrival order."""
    summed = keyed_running_sums(
        readings, ["sensor_id"], ["seq"], F.col("seq"), {"running_vc": "vc"}, True, rows_per_bucket
    )
    return summed.select("seq", "sensor_id", "running_vc")


def connect_tagged(readings: DataFrame, pumps: DataFrame) -> DataFrame:
    """Readings and pump events as one stream tagged by side, keyed by sensor."""
    left = readings.select(
        F.lit("reading").alias("side"),
        F.col("seq").alias("id"),
        "sensor_id",
        strict_long("ts").alias("event_s"),
        F.col("vc").alias("amount"),
    )
    right = pumps.select(
        F.lit("pump").alias("side"),
        F.col("event_seq").alias("id"),
        "sensor_id",
        F.col("t").alias("event_s"),
        F.col("v").alias("amount"),
    )
    return left.unionByName(right)


def sensor_id_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return sensor_id_projection(readings)


def sensor_flatmap_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return sensor_flatmap_filter(readings)


def key_by_partition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return key_by_partition(readings)


def readings_redelivery_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return readings_redelivery_dedup(readings)


def sensor_running_level_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return sensor_running_level_sum(readings)


def connect_tagged_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return connect_tagged(readings, pumps)


SENSOR_IDS_SQL = "SELECT seq, sensor_id FROM readings"

FLATMAP_SQL = """
SELECT seq, CAST(0 AS INTEGER) AS pos, sensor_id AS value FROM readings WHERE sensor_id IN ('s1', 's2')
UNION ALL SELECT seq, CAST(1 AS INTEGER), ts FROM readings WHERE sensor_id = 's2'"""

ALL_READINGS_SQL = "SELECT * FROM readings"

FIRST_ARRIVALS_SQL = """
SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY seq) = 1"""

RUNNING_LEVEL_SUM_SQL = """
SELECT seq, sensor_id, CAST(coalesce(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_vc FROM readings"""

TAGGED_STREAMS_SQL = f"""
SELECT 'reading' AS side, seq AS id, sensor_id, {sql.EVENT_S} AS event_s, vc AS amount FROM readings
UNION ALL SELECT 'pump', event_seq, sensor_id, t, v FROM pump_events"""
