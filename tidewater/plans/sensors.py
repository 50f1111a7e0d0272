"""What is known of each sensor: current level, response to pumps, levels by tag, and missed deadlines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import comma_fields, field, is_valid_utf8, strict_int, strict_long
from tidewater.operators.joins import next_after
from tidewater.operators.parts import dealt
from tidewater.plans.common import load, sensor_feed
from tidewater.plans.sql import EVENT_S, comma_fields as fields_sql, floor_to, int32, int64

BUCKET_US = 60_000_000


def reported_levels(readings: DataFrame) -> DataFrame:
    """Readings with an integer event time and a level: sensor_id, event_s, vc."""
    return readings.select("sensor_id", strict_long("ts").alias("event_s"), "vc").dropna(subset=["event_s", "vc"])


def line_levels(lines: DataFrame, line: str) -> DataFrame:
    """The same from text lines ``id,ts,vc``; other lines are left out."""
    fields = comma_fields(line)
    out = lines.select(field(fields, 0).alias("sensor_id"), strict_long(field(fields, 1)).alias("event_s"), strict_int(field(fields, 2)).alias("vc"))
    return out.dropna(subset=["event_s", "vc"])


def latest_levels(*sources: DataFrame) -> DataFrame:
    """Each sensor's level at its largest event time (ties: the largest level)."""
    latest = F.max(F.struct("event_s", "vc")).alias("_last")
    return reduce(DataFrame.unionByName, sources).groupBy("sensor_id").agg(latest).select("sensor_id", "_last.*")


def sensor_latest_levels(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Each sensor's latest known level over readings, the sensor feed and Kafka records."""
    values = records.where(is_valid_utf8("value")).select(F.col("value").cast("string").alias("value"))
    return latest_levels(reported_levels(readings), line_levels(sensor_feed(lines), "line"), line_levels(values, "value"))


def pump_level_response(pumps: DataFrame, readings: DataFrame, bound_s: int = 3) -> DataFrame:
    """Each pump event with the nearest level before and after it, within ``bound_s`` seconds, and the change."""
    levels = reported_levels(readings).groupBy("sensor_id", "event_s").agg(F.max("vc").alias("vc"))
    offsets = F.array(*[F.lit(d) for d in range(-bound_s, bound_s + 1) if d])
    near = pumps.dropna(subset=["t"]).select("event_seq", "sensor_id", "t", "v", F.explode(offsets).alias("_d"))
    near = near.withColumn("event_s", F.try_add("t", F.col("_d"))).join(levels, ["sensor_id", "event_s"], "left")
    d, known = F.col("_d"), F.col("vc").isNotNull()
    out = near.groupBy("event_seq", "sensor_id", "t", "v").agg(
        F.max_by("vc", F.when(known & (d < 0), d)).alias("level_before"), F.min_by("vc", F.when(known & (d > 0), d)).alias("level_after")
    )
    return out.withColumn("change", F.col("level_after").cast("long") - F.col("level_before"))


def tag_level_windows(readings: DataFrame, tags: DataFrame, size_s: int = 10) -> DataFrame:
    """Per tag and tumbling event window: sensors and readings counted once each, and the range of levels.

    A reading whose window would start before the smallest 64-bit number is left out.
    """
    names = tags.select("sensor_id", F.lower(F.trim("tag")).alias("tag")).distinct()
    timed = readings.select("sensor_id", "reading_id", "vc", strict_long("ts").alias("event_s")).where("event_s is not null")
    start = F.try_subtract("event_s", F.pmod("event_s", F.lit(size_s)))
    timed = timed.withColumn("window_start_s", start).where("window_start_s is not null")
    window = ["tag", "window_start_s"]
    # Sensors and readings are counted apart: in one step every row would be held once for each.
    sensors = timed.select("sensor_id", "window_start_s").distinct().join(names, "sensor_id").groupBy(*window).agg(F.count("sensor_id").alias("sensor_count"))
    tagged = dealt(timed.join(names, "sensor_id").select(*window, "reading_id", "vc"), "reading_id")
    once = tagged.groupBy("reading_id", *window).agg(F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"))
    readings_of = once.groupBy(*window).agg(F.count("reading_id").alias("reading_count"), F.min("vc_min").alias("vc_min"), F.max("vc_max").alias("vc_max"))
    # A union rather than a join, which would lose a null tag.
    both = readings_of.unionByName(sensors, allowMissingColumns=True).groupBy(*window)
    return both.agg(F.max("sensor_count").alias("sensor_count"), F.max("reading_count").alias("reading_count"), F.min("vc_min").alias("vc_min"), F.max("vc_max").alias("vc_max"))


def deadline_watchdog(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Whether each requested deadline was met by a reading, cancelled first, or missed.

    Only what arrives after the request and up to the deadline counts; a
    reading and a cancellation at the same instant count as met.
    """
    asked = requests.where("deadline_ms is not null").withColumn("_at", F.unix_micros("arrived_at"))
    pending = asked.where("action = 'set'").select("request_id", "sensor_id", "deadline_ms", "_at")
    heard = readings.select("sensor_id", F.unix_micros("arrived_at").alias("_at"))
    found = next_after(pending, heard, ["sensor_id"], "_at", "_at", BUCKET_US, "_met")
    found = next_after(found, asked.where("action = 'delete'"), ["sensor_id", "deadline_ms"], "_at", "_at", BUCKET_US, "_cancelled")
    in_time = lambda c: F.when(F.ceil(F.col(c) / 1000) <= F.col("deadline_ms"), F.col(c))
    found = found.withColumns({"_met": in_time("_met"), "_cancelled": in_time("_cancelled")})
    settled = F.least("_met", "_cancelled")
    outcome = F.when(settled.isNull(), "missed").when(settled == F.col("_met"), "met").otherwise("cancelled")
    return found.select("request_id", "sensor_id", "deadline_ms", outcome.alias("outcome"), F.timestamp_micros(settled).alias("settled_at"))


def sensor_latest_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_latest_levels(*load(spark, base_dir, "readings", "socket_lines", "kafka_records"))


def pump_level_response_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pump_level_response(*load(spark, base_dir, "pump_events", "readings"))


def tag_level_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_level_windows(*load(spark, base_dir, "readings", "sensor_tags"))


def deadline_watchdog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return deadline_watchdog(*load(spark, base_dir, "timer_requests", "readings"))


# DuckDB can't tell valid UTF-8 from a column's bytes without an error, hence TRY.
LATEST_LEVELS_SQL = f"""
WITH lines AS (
  SELECT {fields_sql("line")} AS f FROM socket_lines WHERE feed = 'sensor'
  UNION ALL SELECT {fields_sql("TRY(decode(value))")} FROM kafka_records
), items AS (
  SELECT sensor_id, {EVENT_S} AS event_s, vc FROM readings
  UNION ALL SELECT f[1], {int64("f[2]")}, {int32("f[3]")} FROM lines
), counted AS (SELECT * FROM items WHERE event_s IS NOT NULL AND vc IS NOT NULL AND sensor_id IS NOT NULL)
SELECT sensor_id, event_s, max(vc) AS vc FROM counted
WHERE (sensor_id, event_s) IN (SELECT (sensor_id, max(event_s)) FROM counted GROUP BY sensor_id) GROUP BY sensor_id, event_s"""

PUMP_RESPONSE_SQL = f"""
WITH levels AS (SELECT sensor_id, {EVENT_S} AS s, max(vc) AS vc FROM readings WHERE vc IS NOT NULL GROUP BY ALL),
found AS (
  SELECT event_seq, p.sensor_id, t, v,
    (SELECT arg_max(vc, s) FROM levels l WHERE l.sensor_id = p.sensor_id AND s BETWEEN t - 3 AND t - 1) AS level_before,
    (SELECT arg_min(vc, s) FROM levels l WHERE l.sensor_id = p.sensor_id AND s BETWEEN t + 1 AND t + 3) AS level_after
  FROM pump_events p WHERE t IS NOT NULL)
SELECT *, level_after::BIGINT - level_before AS change FROM found"""

TAG_WINDOWS_SQL = f"""
WITH names AS (SELECT DISTINCT sensor_id, lower(trim(tag, ' ')) AS tag FROM sensor_tags),
timed AS (SELECT *, {EVENT_S} AS s FROM readings)
SELECT tag, {floor_to("s", 10)} AS window_start_s, count(DISTINCT sensor_id) AS sensor_count,
  count(DISTINCT reading_id) AS reading_count, min(vc) AS vc_min, max(vc) AS vc_max
FROM timed JOIN names USING (sensor_id) WHERE s IS NOT NULL GROUP BY ALL"""

WATCHDOG_SQL = """
WITH pending AS (SELECT *, make_timestamp(deadline_ms * 1000) AS due FROM timer_requests WHERE action = 'set' AND deadline_ms IS NOT NULL),
met AS (
  SELECT request_id, min(r.arrived_at) AS met_at FROM pending p JOIN readings r
  ON p.sensor_id = r.sensor_id AND r.arrived_at > p.arrived_at AND r.arrived_at <= p.due GROUP BY ALL),
gone AS (
  SELECT p.request_id, min(d.arrived_at) AS gone_at FROM pending p JOIN timer_requests d
  ON p.sensor_id = d.sensor_id AND d.action = 'delete' AND d.deadline_ms = p.deadline_ms
  AND d.arrived_at > p.arrived_at AND d.arrived_at <= p.due GROUP BY ALL)
SELECT request_id, sensor_id, deadline_ms,
  CASE WHEN met_at IS NULL AND gone_at IS NULL THEN 'missed' WHEN gone_at IS NULL OR met_at <= gone_at THEN 'met' ELSE 'cancelled' END AS outcome,
  least(met_at, gone_at) AS settled_at
FROM pending LEFT JOIN met USING (request_id) LEFT JOIN gone USING (request_id)"""
