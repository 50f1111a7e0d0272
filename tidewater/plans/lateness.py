"""Watermarks and late data, replayed exactly over the arrival log.

Each reading meets the watermark of everything that arrived before it
(``seq`` order, all sensors): the largest event time so far, minus the
out-of-order delay, minus 1 ms. From that one label follow the classic
streaming outcomes: which rows a window kept, which re-fired a window held
open for allowed lateness, and which were diverted as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import in_calendar, micros, ms_between
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, plan_buckets, running_max_before
from tidewater.operators.watermark import (
    LATE,
    ON_TIME,
    REFIRE,
    lateness_class,
    window_closed,
    with_arrival_watermark,
)
from tidewater.operators.windows import tumbling_start
from tidewater.plans import sql
from tidewater.plans.common import load, timed_readings

SIZE_S = 10
DELAY_MS = 3000
ALLOWED_LATENESS_MS = 2000
PERIOD_US = 200_000


def marked_readings(readings: DataFrame, delay_ms: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Timed readings with the watermark each met on arrival (``watermark_ms``).

    Buckets are planned from the raw ``seq`` column, which needs no parsing.
    """
    buckets = plan_buckets(readings.select("seq"), F.col("seq"), rows_per_bucket)
    return with_arrival_watermark(
        timed_readings(readings, as_instant=False), "event_ms", ["seq"], F.col("seq"), delay_ms, "watermark_ms", rows_per_bucket, buckets
    )


def _windowed(marked: DataFrame, size_s: int) -> DataFrame:
    """Marked rows with their window, as far as timestamps can hold its bounds."""
    ws = tumbling_start("event_s", size_s)
    return marked.where(in_calendar("event_s", size_s)).withColumn("_ws", ws).withColumn("_end_ms", (F.col("_ws") + F.lit(size_s)) * F.lit(1000))


def window_collect_with_watermark(readings: DataFrame, delay_ms: int, size_s: int = SIZE_S) -> DataFrame:
    """Per sensor and tumbling event window, the rows kept by a live job.

    A row is dropped when its window had already fired on arrival; at the
    end of input every window fires.
    """
    w = _windowed(marked_readings(readings, delay_ms), size_s)
    kept = w.where(~window_closed(F.col("watermark_ms"), F.col("_end_ms")))
    grouped = kept.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("seq")).alias("seqs")
    )
    return grouped.select(
        "sensor_id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
        "row_count",
        "seqs",
    )


def tumbling_event_window_collect(readings: DataFrame) -> DataFrame:
    """Windows closed by a monotonic watermark (no wait for stragglers)."""
    return window_collect_with_watermark(readings, 0)


def out_of_order_window_collect(readings: DataFrame) -> DataFrame:
    """Windows that wait 3 s for out-of-order rows; later stragglers drop out."""
    return window_collect_with_watermark(readings, DELAY_MS)


def watermark_per_row_audit(readings: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Every timed reading with the watermark it met and how far behind it was."""
    marked = marked_readings(readings, delay_ms)
    return marked.select(
        "seq",
        "sensor_id",
        "event_ms",
        "watermark_ms",
        ms_between(F.col("watermark_ms"), F.col("event_ms")).alias("behind_ms"),
    )


def sensor_lateness_profile(readings: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per sensor: rows, rows behind the watermark, and the largest lag."""
    audit = watermark_per_row_audit(readings, delay_ms)
    return audit.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("behind_ms") > F.lit(0), F.lit(1))).alias("behind_count"),
        F.max("behind_ms").alias("max_behind_ms"),
    )


def watermark_periodic_audit(readings: DataFrame, delay_ms: int = DELAY_MS, period_us: int = PERIOD_US) -> DataFrame:
    """Per ingest period: rows, the watermark published at its end, and stragglers.

    The watermark is published once per period, as a periodic generator
    does. A straggler is a row below the watermark published before its
    period began. Periods are folded to one row each first, so the ordered
    scan runs over periods, not rows.
    """
    timed = timed_readings(readings, as_instant=False).withColumn("_p", micros("arrived_at") - F.pmod(micros("arrived_at"), F.lit(period_us)))
    periods = timed.groupBy("_p").agg(F.max("event_ms").alias("_max"))
    # Bucket the period keys from the raw arrival column (no parse, no aggregate).
    buckets = plan_buckets(readings.select("arrived_at"), micros("arrived_at"))
    carried = running_max_before(periods, {"_before": F.col("_max")}, ["_p"], F.col("_p"), buckets=buckets)
    published = carried.select(
        "_p",
        (F.greatest("_before", "_max") - F.lit(delay_ms + 1)).alias("watermark_ms"),
        (F.col("_before") - F.lit(delay_ms + 1)).alias("_prev_wm"),
    )
    joined = timed.select("_p", "event_ms").join(broadcast_if_small(published, 1_000_000), "_p")
    audit = joined.groupBy("_p").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.first("watermark_ms").alias("watermark_ms"),
        F.count(F.when(F.col("event_ms") < F.col("_prev_wm"), F.lit(1))).alias("stragglers"),
    )
    return audit.select(F.timestamp_micros("_p").alias("period_start"), "row_count", "watermark_ms", "stragglers")


def classified_readings(
    readings: DataFrame, delay_ms: int = DELAY_MS, allowed_ms: int = ALLOWED_LATENESS_MS, size_s: int = SIZE_S
) -> DataFrame:
    """Timed readings with window start ``_ws`` and class on_time / refire / late."""
    w = _windowed(marked_readings(readings, delay_ms), size_s)
    return w.withColumn("_class", lateness_class(F.col("watermark_ms"), F.col("_end_ms"), allowed_ms))


def allowed_lateness_windows(readings: DataFrame) -> DataFrame:
    """Every firing of every window kept open for allowed lateness.

    Firing 0 holds the on-time rows; each re-fire row, in arrival order,
    emits the window again with everything counted so far. Late rows join no
    firing (see ``late_rows_side_output``). One ordered window per (sensor,
    window) computes the on-time totals and the running re-fire totals in a
    single pass; the first row of a window also emits firing 0.
    """
    c = classified_readings(readings).select("sensor_id", "_ws", "seq", "vc", "_class")
    whole = Window.partitionBy("sensor_id", "_ws")
    upto = whole.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_time = F.col("_class") == F.lit(ON_TIME)
    refire = F.col("_class") == F.lit(REFIRE)

    def total(cond, value, frame):
        return F.sum(F.when(cond, value)).over(frame)

    staged = c.select(
        "sensor_id",
        "_ws",
        refire.alias("_refire"),
        F.row_number().over(whole.orderBy("seq")).alias("_pos"),
        F.coalesce(total(on_time, F.lit(1), whole), F.lit(0)).alias("_n0"),
        total(on_time, F.col("vc").cast("long"), whole).alias("_s0"),
        F.coalesce(total(on_time & F.col("vc").isNotNull(), F.lit(1), whole), F.lit(0)).alias("_v0"),
        F.coalesce(total(refire, F.lit(1), upto), F.lit(0)).alias("_k"),
        total(refire, F.col("vc").cast("long"), upto).alias("_s1"),
        F.coalesce(total(refire & F.col("vc").isNotNull(), F.lit(1), upto), F.lit(0)).alias("_v1"),
    )
    firings = F.array(
        F.when((F.col("_pos") == 1) & (F.col("_n0") > 0), F.struct(F.lit(0).alias("firing"), F.lit(0).alias("k"))),
        F.when(F.col("_refire"), F.struct(F.col("_k").cast("int").alias("firing"), F.col("_k").alias("k"))),
    )
    emitted = staged.withColumn("_f", F.explode(F.filter(firings, lambda x: x.isNotNull())))
    k = F.col("_f.k")
    return emitted.select(
        "sensor_id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.col("_f.firing").alias("firing"),
        (F.col("_n0") + k).cast("long").alias("row_count"),
        F.when(
            F.col("_v0") + F.when(k > 0, F.col("_v1")).otherwise(F.lit(0)) > 0,
            F.coalesce("_s0", F.lit(0)) + F.when(k > 0, F.coalesce("_s1", F.lit(0))).otherwise(F.lit(0)),
        ).alias("vc_sum"),
    )


def allowed_lateness_final_windows(readings: DataFrame) -> DataFrame:
    """Each window's content when allowed lateness expires: on-time plus re-fire rows."""
    c = classified_readings(readings).where(F.col("_class") != F.lit(LATE))
    grouped = c.groupBy("sensor_id", "_ws").agg(F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum"))
    return grouped.select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"), "row_count", "vc_sum")


def late_rows_side_output(readings: DataFrame) -> DataFrame:
    """Rows that arrived after their window's allowed lateness expired."""
    c = classified_readings(readings).where(F.col("_class") == F.lit(LATE))
    return c.select(
        "seq",
        "sensor_id",
        F.timestamp_seconds("event_s").alias("event_time"),
        F.timestamp_seconds("_ws").alias("window_start"),
        "watermark_ms",
    )


def lateness_class_counts(readings: DataFrame) -> DataFrame:
    """Per event window (sensors pooled): on-time, re-fire and late counts."""
    c = classified_readings(readings)

    def count_of(cls: str):
        return F.count(F.when(F.col("_class") == F.lit(cls), F.lit(1)))

    grouped = c.groupBy("_ws").agg(
        count_of(ON_TIME).alias("on_time"), count_of(REFIRE).alias("refire"), count_of(LATE).alias("late")
    )
    return grouped.select(F.timestamp_seconds("_ws").alias("window_start"), "on_time", "refire", "late")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "readings")[0]


def tumbling_event_window_collect_job(spark, base_dir):
    return tumbling_event_window_collect(_readings(spark, base_dir))


def out_of_order_window_collect_job(spark, base_dir):
    return out_of_order_window_collect(_readings(spark, base_dir))


def watermark_per_row_audit_job(spark, base_dir):
    return watermark_per_row_audit(_readings(spark, base_dir))


def watermark_periodic_audit_job(spark, base_dir):
    return watermark_periodic_audit(_readings(spark, base_dir))


def sensor_lateness_profile_job(spark, base_dir):
    return sensor_lateness_profile(_readings(spark, base_dir))


def allowed_lateness_windows_job(spark, base_dir):
    return allowed_lateness_windows(_readings(spark, base_dir))


def allowed_lateness_final_windows_job(spark, base_dir):
    return allowed_lateness_final_windows(_readings(spark, base_dir))


def late_rows_side_output_job(spark, base_dir):
    return late_rows_side_output(_readings(spark, base_dir))


def lateness_class_counts_job(spark, base_dir):
    return lateness_class_counts(_readings(spark, base_dir))


def _marked_sql(delay_ms: int) -> str:
    return f"""
SELECT seq, sensor_id, vc, s, s * 1000 AS ems, {sql.floor_to('s', 10)} AS ws,
       max(s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms + 1} AS wm
FROM (SELECT *, {sql.EVENT_S} AS s FROM readings) WHERE s IS NOT NULL"""


def _collect_sql(delay_ms: int) -> str:
    return f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS row_count, list(seq ORDER BY seq) AS seqs
FROM ({_marked_sql(delay_ms)}) WHERE wm IS NULL OR wm < (ws + 10) * 1000 - 1 GROUP BY sensor_id, ws"""


MONOTONIC_WINDOW_COLLECT_SQL = _collect_sql(0)
BOUNDED_DELAY_WINDOW_COLLECT_SQL = _collect_sql(DELAY_MS)

ROW_WATERMARKS_SQL = f"""
SELECT seq, sensor_id, ems AS event_ms, wm AS watermark_ms, wm - ems AS behind_ms FROM ({_marked_sql(DELAY_MS)})"""

SENSOR_LATENESS_SQL = f"""
SELECT sensor_id, count(*) AS row_count, count(*) FILTER (WHERE wm - ems > 0) AS behind_count,
       max(wm - ems) AS max_behind_ms
FROM ({_marked_sql(DELAY_MS)}) GROUP BY sensor_id"""

PERIODIC_WATERMARKS_SQL = f"""
WITH r AS (SELECT epoch_us(arrived_at) // 200000 AS p, {sql.EVENT_S} * 1000 AS ems FROM readings
           WHERE {sql.EVENT_S} IS NOT NULL),
pm AS (SELECT p, max(ems) AS m FROM r GROUP BY p),
pw AS (SELECT p, max(m) OVER (ORDER BY p ROWS UNBOUNDED PRECEDING) - 3001 AS wm,
              max(m) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS prev FROM pm)
SELECT to_timestamp(0) + to_microseconds(pw.p * 200000) AS period_start, count(*) AS row_count,
       any_value(pw.wm) AS watermark_ms, count(*) FILTER (WHERE r.ems < pw.prev) AS stragglers
FROM r JOIN pw USING (p) GROUP BY pw.p"""

_CLASSIFIED = f"""
SELECT *, CASE WHEN wm IS NULL OR wm < (ws + 10) * 1000 - 1 THEN 'on_time'
               WHEN wm < (ws + 10) * 1000 + 1999 THEN 'refire' ELSE 'late' END AS cls
FROM ({_marked_sql(DELAY_MS)})"""

LATENESS_FIRINGS_SQL = f"""
WITH c AS ({_CLASSIFIED}),
o AS (SELECT sensor_id, ws, count(*) AS n0, sum(vc) AS s0, count(vc) AS v0 FROM c WHERE cls = 'on_time' GROUP BY ALL),
f AS (SELECT sensor_id, ws, row_number() OVER w AS firing, sum(vc) OVER w AS s1, count(vc) OVER w AS v1
      FROM c WHERE cls = 'refire'
      WINDOW w AS (PARTITION BY sensor_id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT sensor_id, to_timestamp(ws) AS window_start, CAST(0 AS INTEGER) AS firing, n0 AS row_count, s0 AS vc_sum FROM o
UNION ALL
SELECT f.sensor_id, to_timestamp(f.ws), CAST(f.firing AS INTEGER), coalesce(o.n0, 0) + f.firing,
       CASE WHEN coalesce(o.v0, 0) + f.v1 > 0 THEN coalesce(o.s0, 0) + coalesce(f.s1, 0) END
FROM f LEFT JOIN o USING (sensor_id, ws)"""

LATENESS_FINAL_WINDOWS_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, count(*) AS row_count, sum(vc) AS vc_sum
FROM ({_CLASSIFIED}) WHERE cls <> 'late' GROUP BY sensor_id, ws"""

LATE_ROWS_SQL = f"""
SELECT seq, sensor_id, to_timestamp(s) AS event_time, to_timestamp(ws) AS window_start, wm AS watermark_ms
FROM ({_CLASSIFIED}) WHERE cls = 'late'"""

LATENESS_CLASS_COUNTS_SQL = f"""
SELECT to_timestamp(ws) AS window_start, count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'refire') AS refire, count(*) FILTER (WHERE cls = 'late') AS late
FROM ({_CLASSIFIED}) GROUP BY ws"""
