"""Windowed aggregation per sensor: tumbling and sliding windows over ingest
time (``arrived_at``) or event time (``ts``), session windows and count
windows.

Every windowed aggregate is a ``groupBy`` on (sensor, window start) with
map-side partial aggregation. Order-dependent reductions (concatenation in
arrival order, buffered rows) collect (seq, value) pairs and sort them inside
the group, so no global order is ever needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_long
from tidewater.functions.time import format_utc, micros
from tidewater.operators.counting import count_window_sliding, count_window_tumbling
from tidewater.operators.dedup import drop_copies
from tidewater.operators.events import with_event_time_from_long
from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_row_number
from tidewater.operators.sessions import merge_spans
from tidewater.operators.windows import assign_sliding, ingest_window_start_us, tumbling_start
from tidewater.plans import sql
from tidewater.plans.common import load, timed_readings

SIZE_S = 10
SLIDE_S = 5
US = 1_000_000
ORDER_PER_PIECE = 100_000


def _ingest_windows(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    return readings.withColumn("_ws", ingest_window_start_us("arrived_at", size_s))


def _bounds_us(size_s: int) -> list[Column]:
    return [
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_s * US)).alias("window_end"),
    ]


def _text_bounds_us(size_s: int) -> list[Column]:
    return [
        format_utc(F.timestamp_micros("_ws")).alias("window_start"),
        format_utc(F.timestamp_micros(F.col("_ws") + F.lit(size_s * US))).alias("window_end"),
    ]


def _ordered_concat(df: DataFrame, keys: list[str], order: str, value: str, out: str, per_piece: int = ORDER_PER_PIECE) -> DataFrame:
    """Values of each group joined with no separator in ``order`` order.

    Ranges of ``order`` are joined first and then with each other, so that no
    task holds all rows of a large group.
    """
    def joined(first: str, text: str) -> Column:
        pairs = F.sort_array(F.collect_list(F.struct(F.col(first).alias("o"), F.col(text).alias("v"))))
        return F.array_join(F.transform(pairs, lambda p: p["v"]), "")

    pieces = df.groupBy(*keys, F.floor(F.col(order) / F.lit(per_piece)).alias("_piece")).agg(joined(order, value).alias("_text"))
    return pieces.groupBy(*keys).agg(joined("_piece", "_text").alias(out))


# Ingest-time windows ---------------------------------------------------------


def window_reduce_concat(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Per sensor and ingest window, the non-null ts texts joined in arrival order."""
    w = _ingest_windows(readings.where(F.col("ts").isNotNull()), size_s)
    grouped = _ordered_concat(w, ["sensor_id", "_ws"], "seq", "ts", "ts_concat")
    return grouped.select("sensor_id", *_bounds_us(size_s), "ts_concat")


def window_reduce_bounds(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """The ordered ts concatenation with bounds formatted as UTC text."""
    w = _ingest_windows(readings.where(F.col("ts").isNotNull()), size_s)
    grouped = _ordered_concat(w, ["sensor_id", "_ws"], "seq", "ts", "ts_concat")
    return grouped.select("sensor_id", *_text_bounds_us(size_s), "ts_concat")


def window_aggregate_sum(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Per sensor and ingest window, the 64-bit sum of the integer ts values.

    One running sum per window, never its rows; windows without an integer
    ts give nothing.
    """
    w = _ingest_windows(readings, size_s).withColumn("_t", strict_long("ts")).where(F.col("_t").isNotNull())
    grouped = w.groupBy("sensor_id", "_ws").agg(F.sum("_t").alias("ts_sum"))
    return grouped.select("sensor_id", *_bounds_us(size_s), "ts_sum")


def window_aggregate_bounds(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """The ts sum with text bounds and the true number of rows per window."""
    w = _ingest_windows(readings, size_s).withColumn("_t", strict_long("ts"))
    grouped = w.groupBy("sensor_id", "_ws").agg(
        F.sum("_t").alias("ts_sum"), F.count(F.lit(1)).alias("row_count")
    )
    return grouped.select("sensor_id", *_text_bounds_us(size_s), "ts_sum", "row_count")


def window_collect_rows(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Per sensor and ingest window: bounds, row count and every row sorted by seq."""
    w = _ingest_windows(readings, size_s)
    grouped = w.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("rows"),
    )
    return grouped.select("sensor_id", *_bounds_us(size_s), "row_count", "rows")


def sliding_ingest_window_counts(readings: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Row count and level sum per sensor in sliding ingest windows."""
    staged = assign_sliding(
        readings.select("sensor_id", "vc", micros("arrived_at").alias("_t")), "_t", size_s * US, slide_s * US, "_ws"
    )
    grouped = staged.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum")
    )
    return grouped.select("sensor_id", *_bounds_us(size_s), "row_count", "vc_sum")


# Event-time windows ----------------------------------------------------------


def _bounds_s(size_s: int) -> list[Column]:
    return [
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
    ]


def sliding_event_window_counts(readings: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Row count and level sum per sensor in sliding event windows, in any arrival order."""
    staged = assign_sliding(timed_readings(readings).select("sensor_id", "vc", "event_s"), "event_s", size_s, slide_s, "_ws")
    grouped = staged.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum")
    )
    return grouped.select("sensor_id", *_bounds_s(size_s), "row_count", "vc_sum")


def sensor_level_stats_tumbling(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Level statistics per sensor and tumbling event window, re-deliveries once.

    Re-deliveries repeat (reading_id, sensor_id, ts, vc) exactly and so fall
    in the same window; they are collapsed before aggregating.
    """
    unique = drop_copies(readings, ["reading_id", "sensor_id", "ts", "vc"])
    timed = timed_readings(unique).withColumn("_ws", tumbling_start("event_s", size_s))
    grouped = timed.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("vc").alias("vc_count"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.sum("vc").alias("vc_sum"),
    )
    return grouped.select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"),
                          "row_count", "vc_count", "vc_min", "vc_max", "vc_sum")


def pump_window_totals(pumps: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Pump event count and total amount per sensor and tumbling event window."""
    timed = with_event_time_from_long(pumps, "t").withColumn("_ws", tumbling_start("event_s", size_s))
    grouped = timed.groupBy("sensor_id", "_ws").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("v").alias("v_sum")
    )
    return grouped.select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"), "event_count", "v_sum")


# Session windows -------------------------------------------------------------


def session_window_gap(readings: DataFrame, gap_s: int = 5) -> DataFrame:
    """Ingest-time sessions per sensor that close after ``gap_s`` seconds of silence."""
    start = micros("arrived_at")
    sessions = merge_spans(readings, ["sensor_id"], start, start + F.lit(gap_s * US), gap_s * US)
    return sessions.select(
        "sensor_id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "row_count",
    )


def session_window_dynamic(readings: DataFrame) -> DataFrame:
    """Ingest-time sessions where each reading's gap is its ``vc`` in seconds.

    Rows whose gap is null or not positive cannot open a span and are left
    out (see ``dynamic_gap_rejects``). The shortest possible span is one
    second, which is the granule of the merge.
    """
    usable = readings.where(F.col("vc") > F.lit(0))
    start = micros("arrived_at")
    end = start + F.col("vc").cast("long") * F.lit(US)
    sessions = merge_spans(usable, ["sensor_id"], start, end, US)
    return sessions.select(
        "sensor_id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "row_count",
    )


def dynamic_gap_rejects(readings: DataFrame) -> DataFrame:
    """Readings that cannot set a session gap: vc null or not positive."""
    return readings.where(F.col("vc").isNull() | (F.col("vc") <= F.lit(0))).select("seq", "sensor_id", "vc")


def event_time_sessions(readings: DataFrame, gap_s: int = 5) -> DataFrame:
    """Event-time sessions per sensor, closing after ``gap_s`` seconds without a reading."""
    timed = timed_readings(readings)
    sessions = merge_spans(timed, ["sensor_id"], F.col("event_s"), F.col("event_s") + F.lit(gap_s), gap_s)
    return sessions.select(
        "sensor_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "row_count",
    )


# Count windows ---------------------------------------------------------------


def _numbered(readings: DataFrame, rows_per_bucket: int) -> DataFrame:
    return keyed_row_number(readings.select("sensor_id", "seq"), ["sensor_id"], ["seq"], F.col("seq"), "_r", rows_per_bucket)


def count_window_sliding_job_df(readings: DataFrame, size: int = 5, slide: int = 2,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the seqs of its last ``size`` readings."""
    out = count_window_sliding(_numbered(readings, rows_per_bucket), ["sensor_id"], "_r", "seq", size, slide, "row_no", "seqs")
    return out.select("sensor_id", F.col("row_no").cast("long").alias("row_no"), "seqs")


def count_window_tumbling_df(readings: DataFrame, size: int = 5, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Disjoint groups of ``size`` readings per sensor; an incomplete tail never fires."""
    out = count_window_tumbling(_numbered(readings, rows_per_bucket), ["sensor_id"], "_r", "seq", size, "group_no", "seqs")
    return out.select("sensor_id", F.col("group_no").cast("long").alias("group_no"), "seqs")


# Jobs ------------------------------------------------------------------------


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "readings")[0]


def window_reduce_concat_job(spark, base_dir):
    return window_reduce_concat(_readings(spark, base_dir))


def window_reduce_bounds_job(spark, base_dir):
    return window_reduce_bounds(_readings(spark, base_dir))


def window_aggregate_sum_job(spark, base_dir):
    return window_aggregate_sum(_readings(spark, base_dir))


def window_aggregate_bounds_job(spark, base_dir):
    return window_aggregate_bounds(_readings(spark, base_dir))


def window_collect_rows_job(spark, base_dir):
    return window_collect_rows(_readings(spark, base_dir))


def sliding_ingest_window_counts_job(spark, base_dir):
    return sliding_ingest_window_counts(_readings(spark, base_dir))


def sliding_event_window_counts_job(spark, base_dir):
    return sliding_event_window_counts(_readings(spark, base_dir))


def sensor_level_stats_tumbling_job(spark, base_dir):
    return sensor_level_stats_tumbling(_readings(spark, base_dir))


def pump_window_totals_job(spark, base_dir):
    return pump_window_totals(load(spark, base_dir, "pump_events")[0])


def session_window_gap_job(spark, base_dir):
    return session_window_gap(_readings(spark, base_dir))


def session_window_dynamic_job(spark, base_dir):
    return session_window_dynamic(_readings(spark, base_dir))


def dynamic_gap_rejects_job(spark, base_dir):
    return dynamic_gap_rejects(_readings(spark, base_dir))


def event_time_sessions_job(spark, base_dir):
    return event_time_sessions(_readings(spark, base_dir))


def count_window_sliding_job(spark, base_dir):
    return count_window_sliding_job_df(_readings(spark, base_dir))


def count_window_tumbling_job(spark, base_dir):
    return count_window_tumbling_df(_readings(spark, base_dir))


# Reference SQL ---------------------------------------------------------------

_WS10 = "(epoch_us(arrived_at) // 10000000) * 10"
_TEXT = "strftime(timezone('UTC', to_timestamp({})), '%Y-%m-%d %H:%M:%S')"

INGEST_WINDOW_CONCAT_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       string_agg(ts, '' ORDER BY seq) AS ts_concat
FROM (SELECT *, {_WS10} AS ws FROM readings WHERE ts IS NOT NULL) GROUP BY sensor_id, ws"""

INGEST_WINDOW_CONCAT_TEXT_BOUNDS_SQL = f"""
SELECT sensor_id, {_TEXT.format('ws')} AS window_start, {_TEXT.format('ws + 10')} AS window_end,
       string_agg(ts, '' ORDER BY seq) AS ts_concat
FROM (SELECT *, {_WS10} AS ws FROM readings WHERE ts IS NOT NULL) GROUP BY sensor_id, ws"""

INGEST_WINDOW_TS_SUM_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, sum(t) AS ts_sum
FROM (SELECT sensor_id, {_WS10} AS ws, {sql.EVENT_S} AS t FROM readings) WHERE t IS NOT NULL
GROUP BY sensor_id, ws"""

INGEST_WINDOW_TS_SUM_TEXT_BOUNDS_SQL = f"""
SELECT sensor_id, {_TEXT.format('ws')} AS window_start, {_TEXT.format('ws + 10')} AS window_end,
       CAST(sum(t) AS BIGINT) AS ts_sum, count(*) AS row_count
FROM (SELECT sensor_id, {_WS10} AS ws, {sql.EVENT_S} AS t FROM readings) GROUP BY sensor_id, ws"""

INGEST_WINDOW_ROWS_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS row_count,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS "rows"
FROM (SELECT *, {_WS10} AS ws FROM readings) GROUP BY sensor_id, ws"""

SLIDING_INGEST_COUNTS_SQL = """
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS row_count, sum(vc) AS vc_sum
FROM (SELECT sensor_id, vc, (epoch_us(arrived_at) // 5000000) * 5 - k * 5 AS ws
      FROM readings, (VALUES (0), (1)) AS hop(k)) GROUP BY sensor_id, ws"""

SLIDING_EVENT_COUNTS_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS row_count, sum(vc) AS vc_sum
FROM (SELECT sensor_id, vc, {sql.floor_to(sql.EVENT_S, 5)} - k * 5 AS ws
      FROM readings, (VALUES (0), (1)) AS hop(k) WHERE {sql.EVENT_S} IS NOT NULL) GROUP BY sensor_id, ws"""

LEVEL_STATS_TUMBLING_SQL = f"""
WITH u AS (SELECT DISTINCT reading_id, sensor_id, ts, vc FROM readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, count(*) AS row_count, count(vc) AS vc_count,
       min(vc) AS vc_min, max(vc) AS vc_max, sum(vc) AS vc_sum
FROM (SELECT *, {sql.floor_to(sql.EVENT_S, 10)} AS ws FROM u WHERE {sql.EVENT_S} IS NOT NULL)
GROUP BY sensor_id, ws"""

PUMP_WINDOW_TOTALS_SQL = f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, count(*) AS event_count, sum(v) AS v_sum
FROM (SELECT *, {sql.floor_to('t', 10)} AS ws FROM pump_events WHERE t IS NOT NULL) GROUP BY sensor_id, ws"""


def _sessions_sql(spans: str) -> str:
    return f"""
WITH s AS ({spans}),
o AS (SELECT *, max(en) OVER (PARTITION BY sensor_id ORDER BY st
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR st > reach THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY st ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, min(st) AS session_start, max(en) AS session_end, count(*) AS row_count
FROM g GROUP BY sensor_id, sid"""


INGEST_SESSIONS_SQL = _sessions_sql(
    "SELECT sensor_id, arrived_at AS st, arrived_at + INTERVAL 5 SECOND AS en FROM readings"
)

DYNAMIC_GAP_SESSIONS_SQL = _sessions_sql(
    "SELECT sensor_id, arrived_at AS st, arrived_at + to_seconds(vc) AS en FROM readings WHERE vc > 0"
)

DYNAMIC_GAP_REJECTS_SQL = "SELECT seq, sensor_id, vc FROM readings WHERE vc IS NULL OR vc <= 0"

EVENT_SESSIONS_SQL = _sessions_sql(
    f"SELECT sensor_id, to_timestamp({sql.EVENT_S}) AS st, to_timestamp({sql.EVENT_S} + 5) AS en "
    f"FROM readings WHERE {sql.EVENT_S} IS NOT NULL"
)

SLIDING_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT sensor_id, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS r FROM readings)
SELECT a.sensor_id, a.r AS row_no, list(b.seq ORDER BY b.seq) AS seqs
FROM n a JOIN n b ON a.sensor_id = b.sensor_id AND b.r BETWEEN a.r - 4 AND a.r
WHERE a.r % 2 = 0 GROUP BY a.sensor_id, a.r"""

TUMBLING_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT sensor_id, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS r FROM readings)
SELECT sensor_id, (r - 1) // 5 + 1 AS group_no, list(seq ORDER BY seq) AS seqs
FROM n GROUP BY sensor_id, (r - 1) // 5 + 1 HAVING count(*) = 5"""


# Processing-time windows -----------------------------------------------------


def live_processing_time_windows(readings: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Per sensor, windows on the job's own clock instead of a stored ingest time.

    Each row is stamped with ``current_timestamp()`` when the job processes
    it. A batch run evaluates that clock once, so all rows of one run share
    a window; the streaming form (``streaming.jobs.processing_time_window_counts``)
    stamps every micro-batch as it arrives.
    """
    stamped = readings.withColumn("processed_at", F.current_timestamp())
    w = F.window("processed_at", f"{size_s} seconds")
    grouped = stamped.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum")
    )
    return grouped.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "vc_sum"
    )


def live_processing_time_windows_job(spark, base_dir):
    return live_processing_time_windows(_readings(spark, base_dir))
