"""Per-sensor deadline alerts on event time and on the ingest clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import micros
from tidewater.operators.timers import fired_by_final_watermark, set_delete_fire_counts
from tidewater.plans import sql
from tidewater.plans.common import load, timed_readings

AFTER_MS = 5000
DELAY_MS = 3000


def event_time_deadline_alerts(readings: DataFrame, after_ms: int = AFTER_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Deadlines ``event time + after_ms`` per sensor that the watermark reached.

    After the whole input the watermark is the largest event time minus the
    delay minus 1 ms; it is computed as a scalar subquery, not on the driver.
    """
    timed = timed_readings(readings, as_instant=False)
    registered = timed.select("sensor_id", (F.col("event_ms") + F.lit(after_ms)).alias("deadline_ms"))
    final_watermark = timed.agg(F.max("event_ms") - F.lit(delay_ms + 1)).scalar()
    return fired_by_final_watermark(registered, ["sensor_id"], "deadline_ms", final_watermark)


def processing_time_deadline_alerts(readings: DataFrame, after_s: int = 5) -> DataFrame:
    """Deadlines ``arrived_at + after_s`` per sensor; on the ingest clock all fire."""
    deadline = F.timestamp_micros(micros("arrived_at") + F.lit(after_s * 1_000_000))
    return readings.select("sensor_id", deadline.alias("deadline")).distinct()


def deadline_cancel_alerts(requests: DataFrame) -> DataFrame:
    """Fire counts per (sensor, deadline) under set and delete requests on the ingest clock."""
    usable = requests.where(F.col("deadline_ms").isNotNull()).withColumn("_clock_us", micros("arrived_at"))
    return set_delete_fire_counts(
        usable,
        ["sensor_id"],
        "deadline_ms",
        "action",
        "_clock_us",
        ["arrived_at", "request_id"],
        deadline_on_clock=F.col("deadline_ms") * F.lit(1000),
    ).select("sensor_id", "deadline_ms", "fires")


def event_time_deadline_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return event_time_deadline_alerts(readings)


def processing_time_deadline_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return processing_time_deadline_alerts(readings)


def deadline_cancel_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (requests,) = load(spark, base_dir, "timer_requests")
    return deadline_cancel_alerts(requests)


EVENT_DEADLINES_SQL = f"""
WITH t AS (SELECT sensor_id, {sql.EVENT_S} * 1000 AS ems FROM readings WHERE {sql.EVENT_S} IS NOT NULL)
SELECT DISTINCT sensor_id, ems + 5000 AS deadline_ms FROM t
WHERE ems + 5000 <= (SELECT max(ems) - 3001 FROM t)"""

INGEST_DEADLINES_SQL = """
SELECT DISTINCT sensor_id, arrived_at + INTERVAL 5 SECOND AS deadline FROM readings"""

SET_DELETE_FIRES_SQL = """
WITH r AS (SELECT *, epoch_us(arrived_at) AS t, deadline_ms * 1000 AS d,
                  action = 'set' AND deadline_ms * 1000 > epoch_us(arrived_at) AS pending
           FROM timer_requests WHERE deadline_ms IS NOT NULL),
s AS (SELECT *, lag(pending) OVER w AS prev_pending, lead(1) OVER w IS NULL AS is_last
      FROM r WINDOW w AS (PARTITION BY sensor_id, deadline_ms ORDER BY arrived_at, request_id))
SELECT sensor_id, deadline_ms, sum(
    (CASE WHEN action = 'set' AND d <= t THEN 1 ELSE 0 END)
  + (CASE WHEN coalesce(prev_pending, false) AND d <= t THEN 1 ELSE 0 END)
  + (CASE WHEN is_last AND pending THEN 1 ELSE 0 END))::BIGINT AS fires
FROM s GROUP BY sensor_id, deadline_ms HAVING fires > 0"""
