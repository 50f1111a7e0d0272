"""Most frequent water levels per sliding event-time window.

The project's flagship analysis: count how often each level ``vc`` occurs in
10-second windows that start every 5 seconds, and rank the two most frequent
levels per window (ties to the smaller level). Counting aggregates map-side
before the shuffle, and the ranking keeps at most two rows per window on
each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import in_calendar
from tidewater.operators.ranking import most_frequent, report_blocks
from tidewater.operators.scans import plan_buckets
from tidewater.operators.watermark import window_closed, with_arrival_watermark
from tidewater.operators.windows import assign_sliding
from tidewater.plans import sql
from tidewater.plans.common import load, parsed_sensor_lines, timed_readings
from tidewater.plans.kafka import valid_sensor_records

SIZE_S = 10
SLIDE_S = 5
TOP_N = 2


def level_counts_sliding(timed: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """(``_ws`` window start in seconds, ``vc``, ``count``) over rows with ``event_s``."""
    windows = assign_sliding(timed.select("event_s", "vc"), "event_s", size_s, slide_s, "_ws")
    return windows.groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("count"))


def rank_levels(counts: DataFrame, size_s: int = SIZE_S, n: int = TOP_N) -> DataFrame:
    ranked = most_frequent(counts, ["_ws"], "vc", "count", n, "rank")
    return ranked.select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
        "rank",
        "vc",
        "count",
    )


def window_value_counts(readings: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Occurrences of each level per sliding event window, over all sensors."""
    counts = level_counts_sliding(timed_readings(readings.where(F.col("vc").isNotNull())), size_s, slide_s)
    return counts.select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
        "vc",
        "count",
    )


def top_levels_sliding(readings: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent levels per sliding window; all timed readings count."""
    counts = level_counts_sliding(timed_readings(readings.where(F.col("vc").isNotNull())), size_s, slide_s)
    return rank_levels(counts, size_s, n)


def window_top_n_report(readings: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S, n: int = TOP_N) -> DataFrame:
    """One text block per window: its end in seconds, then one line per ranked level."""
    counts = level_counts_sliding(timed_readings(readings.where(F.col("vc").isNotNull())), size_s, slide_s)
    ranked = most_frequent(counts, ["_ws"], "vc", "count", n, "rank").withColumn(
        "window_end_s", F.col("_ws") + F.lit(size_s)
    )
    line = F.concat(
        F.lit("top"), F.col("rank").cast("string"), F.lit(" vc: "), F.col("vc").cast("string"),
        F.lit(" count: "), F.col("count").cast("string"), F.lit("\n"),
    )
    header = F.concat(F.lit("window: "), F.col("window_end_s").cast("string"), F.lit("s\n"))
    return report_blocks(ranked, ["window_end_s"], "rank", line, header, "report")


def socket_top_levels(
    lines: DataFrame, delay_ms: int = 0, size_s: int = SIZE_S, slide_s: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """The flagship job over the raw sensor feed, with its watermark.

    Lines need three fields. Each row meets the watermark of the rows that
    arrived before it (``seq`` order); a row whose window had already fired
    is dropped from that window, exactly as a live job would drop it.
    """
    parsed = parsed_sensor_lines(lines, min_fields=3, as_instant=False).where(F.col("vc").isNotNull())
    buckets = plan_buckets(lines.select("seq"), F.col("seq"))
    marked = with_arrival_watermark(parsed, "event_ms", ["seq"], F.col("seq"), delay_ms, buckets=buckets)
    windows = assign_sliding(marked.where(in_calendar("event_s", size_s)), "event_s", size_s, slide_s, "_ws")
    end_ms = (F.col("_ws") + F.lit(size_s)) * F.lit(1000)
    kept = windows.where(~window_closed(F.col("watermark_ms"), end_ms))
    counts = kept.groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("count"))
    return rank_levels(counts, size_s, n)


def kafka_top_levels(records: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S, n: int = TOP_N) -> DataFrame:
    """Top levels over both Kafka topics, replays counted once."""
    valid = valid_sensor_records(records).select(F.col("event_s"), "vc")
    return rank_levels(level_counts_sliding(valid, size_s, slide_s), size_s, n)


def window_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return window_value_counts(readings)


def top_levels_sliding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return top_levels_sliding(readings)


def window_top_n_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = load(spark, base_dir, "readings")
    return window_top_n_report(readings)


def socket_top_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return socket_top_levels(lines)


def kafka_top_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = load(spark, base_dir, "kafka_records")
    return kafka_top_levels(records)


_SLIDING_COUNTS = f"""
  SELECT {sql.floor_to('s', 5)} - k * 5 AS ws, vc, count(*) AS cnt
  FROM src, (VALUES (0), (1)) AS hop(k) GROUP BY ALL"""

_RANKED = """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS INTEGER) AS "rank",
       vc, cnt AS "count"
FROM c QUALIFY "rank" <= 2"""

LEVEL_COUNTS_SLIDING_SQL = f"""
WITH src AS (SELECT {sql.EVENT_S} AS s, vc FROM readings WHERE vc IS NOT NULL AND {sql.EVENT_S} IS NOT NULL),
c AS ({_SLIDING_COUNTS})
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, vc, cnt AS "count" FROM c"""

TOP_LEVELS_SLIDING_SQL = f"""
WITH src AS (SELECT {sql.EVENT_S} AS s, vc FROM readings WHERE vc IS NOT NULL AND {sql.EVENT_S} IS NOT NULL),
c AS ({_SLIDING_COUNTS})
{_RANKED}"""

TOP_LEVELS_REPORT_SQL = f"""
WITH src AS (SELECT {sql.EVENT_S} AS s, vc FROM readings WHERE vc IS NOT NULL AND {sql.EVENT_S} IS NOT NULL),
c AS ({_SLIDING_COUNTS}),
r AS (SELECT ws + 10 AS e, vc, cnt, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS rk FROM c QUALIFY rk <= 2)
SELECT e AS window_end_s,
       'window: ' || e || 's' || chr(10) ||
       string_agg('top' || rk || ' vc: ' || vc || ' count: ' || cnt || chr(10), '' ORDER BY rk) AS report
FROM r GROUP BY e"""

SOCKET_TOP_LEVELS_SQL = f"""
WITH p AS (SELECT seq, {sql.comma_fields('line')} AS f FROM socket_lines WHERE feed = 'sensor'),
v AS (SELECT seq, {sql.int64('f[2]')} AS s, {sql.int32('f[3]')} AS vc FROM p WHERE len(f) >= 3),
t AS (SELECT seq, s, vc,
        max(s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
      FROM v WHERE s IS NOT NULL AND vc IS NOT NULL),
w AS (SELECT {sql.floor_to('s', 5)} - k * 5 AS ws, vc, wm FROM t, (VALUES (0), (1)) AS hop(k)),
c AS (SELECT ws, vc, count(*) AS cnt FROM w WHERE wm IS NULL OR wm < (ws + 10) * 1000 - 1 GROUP BY ws, vc)
{_RANKED}"""

KAFKA_TOP_LEVELS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM kafka_records),
p AS (SELECT {sql.comma_fields('try(decode(value))')} AS f FROM d WHERE try(decode(value)) IS NOT NULL),
src AS (SELECT {sql.int64('f[2]')} AS s, {sql.int32('f[3]')} AS vc FROM p
        WHERE len(f) >= 3 AND {sql.int64('f[2]')} IS NOT NULL AND {sql.int32('f[3]')} IS NOT NULL),
c AS ({_SLIDING_COUNTS})
{_RANKED}"""
