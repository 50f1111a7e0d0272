"""Joins of readings with sensor tags and pump events.

* full history: every reading with every tag of its sensor (tags are a
  dimension-sized table, broadcast once its size is checked);
* window join: same sensor, same 5-second event window;
* interval join: same sensor, times within 3 seconds either side;
* the live forms of the last two replay both watermarks over the
  interleaved arrival log and drop or divert late rows before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms_from_seconds, in_calendar, micros
from tidewater.operators.events import with_event_time_from_long
from tidewater.operators.joins import full_history_join, interval_join, interval_totals, window_join
from tidewater.operators.scans import plan_buckets
from tidewater.operators.watermark import window_closed, with_two_sided_watermark
from tidewater.operators.windows import tumbling_start
from tidewater.plans import sql
from tidewater.plans.common import load, timed_readings
from tidewater.session import scratch_path

JOIN_WINDOW_S = 5
BOUND_S = 3
DELAY_MS = 3000


def _readings(readings: DataFrame) -> DataFrame:
    return timed_readings(readings, as_instant=False).select("seq", "sensor_id", F.col("event_s").alias("reading_s"), "arrived_at")


def _pumps(pumps: DataFrame) -> DataFrame:
    timed = with_event_time_from_long(pumps, "t", as_instant=False)
    return timed.select("event_seq", "sensor_id", F.col("event_s").alias("pump_s"), "v", "arrived_at")


def sensor_tag_history(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every reading paired with every tag row of its sensor (exact id match)."""
    pairs = full_history_join(
        readings.select("sensor_id", "seq", "ts"), tags.select("sensor_id", "tag", "weight"), ["sensor_id"]
    )
    return pairs.select("sensor_id", "seq", "ts", "tag", "weight")


def readings_pumps_window_join(readings: DataFrame, pumps: DataFrame, size_s: int = JOIN_WINDOW_S) -> DataFrame:
    """Reading and pump pairs of one sensor in the same tumbling event window."""
    pairs = window_join(
        _readings(readings).drop("arrived_at").where(in_calendar("reading_s", size_s)),
        _pumps(pumps).drop("arrived_at").where(in_calendar("pump_s", size_s)),
        "sensor_id", "reading_s", "pump_s", size_s, "_ws",
    )
    return pairs.select(
        "sensor_id", F.timestamp_seconds("_ws").alias("window_start"), "seq", "event_seq", "reading_s", "pump_s", "v"
    )


def readings_pumps_interval_join(readings: DataFrame, pumps: DataFrame, bound_s: int = BOUND_S) -> DataFrame:
    """Reading and pump pairs of one sensor at most ``bound_s`` seconds apart."""
    pairs = interval_join(
        _readings(readings).drop("arrived_at"), _pumps(pumps).drop("arrived_at"), "sensor_id", "reading_s", "pump_s", -bound_s, bound_s
    )
    return pairs.select("sensor_id", "seq", "event_seq", "reading_s", "pump_s", "v")


def pump_interval_totals(readings: DataFrame, pumps: DataFrame, bound_s: int = BOUND_S) -> DataFrame:
    """Per reading: pump events of its sensor within ``bound_s`` seconds, and their total."""
    totals = interval_totals(
        _readings(readings).drop("arrived_at"),
        _pumps(pumps).select("sensor_id", "pump_s", "v"),
        "sensor_id",
        "reading_s",
        "pump_s",
        "v",
        -bound_s,
        bound_s,
        "pump_count",
        "v_sum",
    )
    return totals.select("seq", "sensor_id", "pump_count", "v_sum")


def interleaved(readings: DataFrame, pumps: DataFrame) -> DataFrame:
    """Both inputs as one arrival log: (side, id, sensor_id, t_s, event_ms, arrived_at).

    Ties on ``arrived_at`` put readings first, then order by id.
    """
    left = _readings(readings).select(
        F.lit(0).alias("side"), F.col("seq").alias("id"), "sensor_id", F.col("reading_s").alias("t_s"), "arrived_at", F.lit(None).cast("int").alias("v")
    )
    right = _pumps(pumps).select(
        F.lit(1).alias("side"), F.col("event_seq").alias("id"), "sensor_id", F.col("pump_s").alias("t_s"), "arrived_at", "v"
    )
    return left.unionByName(right).withColumn("event_ms", epoch_ms_from_seconds("t_s"))


def _marked_log(readings: DataFrame, pumps: DataFrame, delay_ms: int) -> DataFrame:
    arrivals = readings.select("arrived_at").unionByName(pumps.select("arrived_at"))
    buckets = plan_buckets(arrivals, micros("arrived_at"))
    return with_two_sided_watermark(
        interleaved(readings, pumps), "side", 0, "event_ms", ["arrived_at", "side", "id"], micros("arrived_at"),
        delay_ms, buckets=buckets,
    )


def _materialized(df: DataFrame) -> DataFrame:
    """Write the labelled log once as Parquet in the shared scratch folder; branches read it back.

    The late outputs and both join inputs all come from the same labelled
    log. Without this, each branch recomputes the watermark scan with its
    own shuffle, since column pruning gives the branches different plans.
    That is cheaper on small inputs; on very large logs one write and three
    pruned reads cost less than two extra shuffles.
    """
    path = scratch_path(df.sparkSession, "labelled-log")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def interval_join_late_outputs(readings: DataFrame, pumps: DataFrame, bound_s: int = BOUND_S,
                               delay_ms: int = DELAY_MS, materialize: bool = False) -> DataFrame:
    """The interval join as a live job: late rows of either side go to their own output.

    A row is late when its event time is below the join's watermark (the
    smaller of the two inputs'). Returns ``output`` = ``joined``,
    ``left_late`` or ``right_late``.
    """
    late = F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))
    marked = _marked_log(readings, pumps, delay_ms).withColumn("_late", late)
    if materialize:
        marked = _materialized(marked)
    late_rows = marked.where(F.col("_late")).select(
        F.when(F.col("side") == 0, F.lit("left_late")).otherwise(F.lit("right_late")).alias("output"),
        "sensor_id",
        F.when(F.col("side") == 0, F.col("id")).alias("seq"),
        F.when(F.col("side") == 1, F.col("id")).alias("event_seq"),
    )
    on_time = marked.where(~F.col("_late"))
    left = on_time.where(F.col("side") == 0).select(F.col("id").alias("seq"), "sensor_id", F.col("t_s").alias("reading_s"))
    right = on_time.where(F.col("side") == 1).select(F.col("id").alias("event_seq"), "sensor_id", F.col("t_s").alias("pump_s"))
    joined = interval_join(left, right, "sensor_id", "reading_s", "pump_s", -bound_s, bound_s).select(
        F.lit("joined").alias("output"), "sensor_id", "seq", "event_seq"
    )
    return joined.unionByName(late_rows)


def window_join_live(readings: DataFrame, pumps: DataFrame, size_s: int = JOIN_WINDOW_S,
                     materialize: bool = False) -> DataFrame:
    """The window join as a live job with monotonic watermarks.

    A row whose window had already fired when it arrived drops out; at the
    end of input every window fires.
    """
    marked = _marked_log(readings, pumps, 0).where(in_calendar("t_s", size_s)).withColumn("_ws", tumbling_start("t_s", size_s))
    if materialize:
        marked = _materialized(marked)
    end_ms = (F.col("_ws") + F.lit(size_s)) * F.lit(1000)
    kept = marked.where(~window_closed(F.col("watermark_ms"), end_ms))
    left = kept.where(F.col("side") == 0).select(F.col("id").alias("seq"), "sensor_id", "_ws")
    right = kept.where(F.col("side") == 1).select(F.col("id").alias("event_seq"), "sensor_id", "_ws")
    pairs = left.join(right, ["sensor_id", "_ws"], "inner")
    return pairs.select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"), "seq", "event_seq")


def full_history_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, tags = load(spark, base_dir, "readings", "sensor_tags")
    return sensor_tag_history(readings, tags)


def window_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return readings_pumps_window_join(readings, pumps)


def interval_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return readings_pumps_interval_join(readings, pumps)


def pump_interval_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return pump_interval_totals(readings, pumps)


def interval_join_late_outputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return interval_join_late_outputs(readings, pumps)


def window_join_live_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readings, pumps = load(spark, base_dir, "readings", "pump_events")
    return window_join_live(readings, pumps)


TAG_HISTORY_SQL = """
SELECT r.sensor_id, r.seq, r.ts, t.tag, t.weight FROM readings r JOIN sensor_tags t ON r.sensor_id = t.sensor_id"""

_R = f"SELECT seq, sensor_id, {sql.EVENT_S} AS reading_s, arrived_at FROM readings WHERE {sql.EVENT_S} IS NOT NULL"
_P = "SELECT event_seq, sensor_id, t AS pump_s, v, arrived_at FROM pump_events WHERE t IS NOT NULL"

WINDOW_JOIN_SQL = f"""
SELECT r.sensor_id, to_timestamp({sql.floor_to('r.reading_s', 5)}) AS window_start, r.seq, p.event_seq,
       r.reading_s, p.pump_s, p.v
FROM ({_R}) r JOIN ({_P}) p ON r.sensor_id = p.sensor_id
 AND {sql.floor_to('r.reading_s', 5)} = {sql.floor_to('p.pump_s', 5)}"""

INTERVAL_JOIN_SQL = f"""
SELECT r.sensor_id, r.seq, p.event_seq, r.reading_s, p.pump_s, p.v
FROM ({_R}) r JOIN ({_P}) p ON r.sensor_id = p.sensor_id AND p.pump_s BETWEEN r.reading_s - 3 AND r.reading_s + 3"""

PUMP_INTERVAL_TOTALS_SQL = f"""
SELECT r.seq, r.sensor_id, count(p.event_seq) AS pump_count, sum(p.v) AS v_sum
FROM ({_R}) r LEFT JOIN ({_P}) p ON r.sensor_id = p.sensor_id AND p.pump_s BETWEEN r.reading_s - 3 AND r.reading_s + 3
GROUP BY r.seq, r.sensor_id"""


def _log_sql(delay_ms: int) -> str:
    return f"""
WITH u AS (SELECT 0 AS side, seq AS id, sensor_id, reading_s AS t_s, arrived_at FROM ({_R})
           UNION ALL SELECT 1, event_seq, sensor_id, pump_s, arrived_at FROM ({_P})),
m AS (SELECT *, max(CASE WHEN side = 0 THEN t_s * 1000 END) OVER w AS lm,
                max(CASE WHEN side = 1 THEN t_s * 1000 END) OVER w AS rm
      FROM u WINDOW w AS (ORDER BY arrived_at, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN lm IS NOT NULL AND rm IS NOT NULL THEN least(lm, rm) - {delay_ms + 1} END AS wm FROM m"""


INTERVAL_JOIN_LATE_OUTPUTS_SQL = f"""
WITH m AS ({_log_sql(DELAY_MS)}),
k AS (SELECT *, coalesce(t_s * 1000 < wm, false) AS late FROM m)
SELECT 'joined' AS output, a.sensor_id, a.id AS seq, b.id AS event_seq
FROM k a JOIN k b ON a.side = 0 AND b.side = 1 AND NOT a.late AND NOT b.late AND a.sensor_id = b.sensor_id
 AND b.t_s BETWEEN a.t_s - 3 AND a.t_s + 3
UNION ALL
SELECT CASE WHEN side = 0 THEN 'left_late' ELSE 'right_late' END, sensor_id,
       CASE WHEN side = 0 THEN id END, CASE WHEN side = 1 THEN id END
FROM k WHERE late"""

WINDOW_JOIN_LIVE_SQL = f"""
WITH m AS ({_log_sql(0)}),
k AS (SELECT *, {sql.floor_to('t_s', 5)} AS ws FROM m),
kept AS (SELECT * FROM k WHERE wm IS NULL OR wm < (ws + 5) * 1000 - 1)
SELECT a.sensor_id, to_timestamp(a.ws) AS window_start, a.id AS seq, b.id AS event_seq
FROM kept a JOIN kept b ON a.side = 0 AND b.side = 1 AND a.sensor_id = b.sensor_id AND a.ws = b.ws"""
