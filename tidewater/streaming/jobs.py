"""Streaming forms of the jobs, on Structured Streaming.

Each function takes streaming DataFrames shaped like the landed tables (a
Kafka, socket or file source mapped to those columns) and returns the
streaming result; the caller picks the sink, trigger and checkpoint. Spark
moves the watermark once per micro-batch, not per row, so a streaming result
can keep a straggler that the exact per-row replay in ``plans`` drops; with
the same batch boundaries and no stragglers the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.events import with_event_time, with_event_time_from_long
from tidewater.operators.words import tokenize
from tidewater.plans.common import parsed_sensor_lines
from tidewater.plans.feeds import WORDS, feed
from tidewater.plans.kafka import POSITION, parse_sensor_records
from tidewater.session import prepare_streaming
from tidewater.streaming.stateful import CountWindow, DeadlineAlerts, FirstArrival, NewOffsets, RunningTotal, SetDeleteDeadlines


def _event_time(df: DataFrame, seconds: str = "event_s") -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds(seconds))


def top_levels(lines: DataFrame, delay: str = "0 seconds", size_s: int = 10, slide_s: int = 5, n: int = 2) -> DataFrame:
    """Top ``n`` levels per sliding event window of the sensor feed; append mode.

    The count per (window, level) is the first stateful step; ranking groups
    those counts again by window, which the watermark also closes, so each
    window is emitted once, after it closes.
    """
    parsed = _event_time(parsed_sensor_lines(lines, min_fields=3)).withWatermark("event_time", delay)
    counts = parsed.groupBy(F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds").alias("window"), "vc").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = counts.groupBy("window").agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("vc"), F.col("count")))), 1, n
        ).alias("top")
    )
    return ranked.select("window", F.posexplode("top").alias("pos", "e")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        (F.col("pos") + F.lit(1)).cast("int").alias("rank"),
        F.col("e.vc").alias("vc"),
        F.col("e.count").alias("count"),
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Current count of every word of the words feed; run in update mode."""
    tokens = tokenize(feed(lines, WORDS), "line", [], "pos", "word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Every token with its word's running total, in arrival order; append mode."""
    prepare_streaming(lines.sparkSession)
    tokens = tokenize(feed(lines, WORDS), "line", ["seq"], "pos", "word")
    columns = ["seq", "pos", "word", "count"]
    return tokens.groupBy("word").transformWithStateInPandas(
        RunningTotal(["seq", "pos"], None, "count", columns),
        "seq long, pos int, word string, count long",
        "Append",
        "None",
    )


def running_level_sums(readings: DataFrame) -> DataFrame:
    """Every reading with its sensor's running total of vc; append mode."""
    prepare_streaming(readings.sparkSession)
    columns = ["seq", "sensor_id", "running_vc"]
    return readings.select("seq", "sensor_id", "vc").groupBy("sensor_id").transformWithStateInPandas(
        RunningTotal(["seq"], "vc", "running_vc", columns),
        "seq long, sensor_id string, running_vc long",
        "Append",
        "None",
    )


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Readings with re-deliveries dropped: the first arrival per reading_id.

    Ids are remembered for good, also over restarts, so a re-delivery is
    dropped however late it comes.
    """
    prepare_streaming(readings.sparkSession)
    columns = ["seq", "reading_id", "sensor_id", "ts", "vc", "arrived_at"]
    return readings.select(*columns).groupBy("reading_id").transformWithStateInPandas(
        FirstArrival("seq", columns),
        "seq long, reading_id long, sensor_id string, ts string, vc int, arrived_at timestamp",
        "Append",
        "None",
    )


def count_windows(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, every ``slide``-th reading emits the seqs of its last ``size`` readings."""
    prepare_streaming(readings.sparkSession)
    processor = CountWindow("seq", "seq", size, slide, "sensor_id", "row_no", "seqs")
    stream = readings.select("sensor_id", "seq").groupBy("sensor_id").transformWithStateInPandas(
        processor, "sensor_id string, row_no long, seqs array<long>", "Append", "None"
    )
    if slide == size:
        # Tumbling: the window ending at row k is group k / size.
        return stream.select("sensor_id", (F.col("row_no") / F.lit(size)).cast("long").alias("group_no"), "seqs")
    return stream


def deadline_alerts(readings: DataFrame, after_ms: int = 5000, delay: str = "3 seconds") -> DataFrame:
    """Per sensor, one alert per distinct deadline ``event time + after_ms`` once the watermark passes it.

    A reading behind the watermark still registers its deadline, which then
    fires at once unless it has fired before.
    """
    prepare_streaming(readings.sparkSession)
    timed = _event_time(with_event_time(readings, "ts")).withWatermark("event_time", delay)
    # Without the event time Spark doesn't drop late readings here.
    registrations = timed.select("sensor_id", (F.col("event_ms") + F.lit(after_ms)).alias("deadline_ms"))
    return registrations.groupBy("sensor_id").transformWithStateInPandas(
        DeadlineAlerts("deadline_ms", "sensor_id", "deadline_ms"),
        "sensor_id string, deadline_ms long",
        "Append",
        "EventTime",
    )


def kafka_ingest(records: DataFrame) -> DataFrame:
    """Parsed Kafka records with replays dropped (``ok`` and ``reason`` kept for quarantine).

    Offsets increase within a topic partition, so the highest one read tells
    replays from new records, however far partitions are apart in time.
    """
    prepare_streaming(records.sparkSession)
    columns = records.select(*POSITION, "kafka_ts", "key", "value")
    schema = "topic string, partition int, offset long, kafka_ts timestamp, key binary, value binary"
    unique = columns.groupBy("topic", "partition").transformWithStateInPandas(NewOffsets("offset"), schema, "Append", "None")
    return parse_sensor_records(unique)


def interval_join(readings: DataFrame, pumps: DataFrame, bound_s: int = 3, delay: str = "3 seconds") -> DataFrame:
    """Readings and pump events of one sensor within ``bound_s`` seconds; append mode.

    Both sides are watermarked, so Spark evicts buffered rows once no future
    partner can fall inside the bound.
    """
    r = _event_time(with_event_time(readings, "ts")).withWatermark("event_time", delay).select(
        "seq", F.col("sensor_id").alias("r_sensor"), F.col("event_s").alias("reading_s"), F.col("event_time").alias("r_time")
    )
    p = _event_time(with_event_time_from_long(pumps, "t")).withWatermark("event_time", delay).select(
        "event_seq", "sensor_id", F.col("event_s").alias("pump_s"), "v", F.col("event_time").alias("p_time")
    )
    cond = (
        (F.col("r_sensor") == F.col("sensor_id"))
        & (F.col("p_time") >= F.col("r_time") - F.expr(f"INTERVAL {bound_s} SECONDS"))
        & (F.col("p_time") <= F.col("r_time") + F.expr(f"INTERVAL {bound_s} SECONDS"))
    )
    return r.join(p, cond, "inner").select("sensor_id", "seq", "event_seq", "reading_s", "pump_s", "v")


def window_join(readings: DataFrame, pumps: DataFrame, size_s: int = 5, delay: str = "0 seconds") -> DataFrame:
    """Readings and pump events of one sensor in the same tumbling event window; append mode."""
    r = _event_time(with_event_time(readings, "ts")).withWatermark("event_time", delay).select(
        "seq", "sensor_id", F.window("event_time", f"{size_s} seconds").alias("window")
    )
    p = _event_time(with_event_time_from_long(pumps, "t")).withWatermark("event_time", delay).select(
        "event_seq", "sensor_id", F.window("event_time", f"{size_s} seconds").alias("window")
    )
    return r.join(p, ["sensor_id", "window"], "inner").select(
        "sensor_id", F.col("window.start").alias("window_start"), "seq", "event_seq"
    )


def final_windows(readings: DataFrame, delay_ms: int = 3000, allowed_lateness_ms: int = 2000, size_s: int = 10) -> DataFrame:
    """Each event window's final content once allowed lateness has expired; append mode."""
    timed = _event_time(with_event_time(readings, "ts")).withWatermark(
        "event_time", f"{(delay_ms + allowed_lateness_ms) / 1000} seconds"
    )
    grouped = timed.groupBy("sensor_id", F.window("event_time", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum")
    )
    return grouped.select("sensor_id", F.col("w.start").alias("window_start"), "row_count", "vc_sum")


def ingest_sessions(readings: DataFrame, gap: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Per sensor, ingest-time sessions closing after ``gap`` of silence; append mode."""
    timed = readings.withWatermark("arrived_at", delay)
    grouped = timed.groupBy("sensor_id", F.session_window("arrived_at", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return grouped.select(
        "sensor_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "row_count"
    )


def processing_time_window_counts(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Per sensor, windows on the job's wall clock; run in update mode."""
    # The watermark lets windows of the past leave the state.
    stamped = readings.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", f"{size_s} seconds")
    grouped = stamped.groupBy("sensor_id", F.window("processed_at", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum")
    )
    return grouped.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "vc_sum"
    )


def window_collect(readings: DataFrame, delay: str = "0 seconds", size_s: int = 10) -> DataFrame:
    """Per sensor and tumbling event window, the kept rows once the watermark closes it; append mode.

    ``delay`` "0 seconds" closes windows with no wait (a monotonic
    watermark); a longer delay waits for out-of-order rows.
    """
    timed = _event_time(with_event_time(readings, "ts")).withWatermark("event_time", delay)
    grouped = timed.groupBy("sensor_id", F.window("event_time", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("seq")).alias("seqs")
    )
    return grouped.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "seqs"
    )


def full_history_join(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every reading with every tag row of its sensor, emitted when the later row arrives.

    Without watermarks Spark keeps both sides in state for good, as a full
    history join must; prefer the interval join for unbounded streams.
    """
    return readings.select("sensor_id", "seq", "ts").join(tags.select("sensor_id", "tag", "weight"), "sensor_id")


def deadline_requests(requests: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Firings of per-sensor deadlines under set and delete requests, on the ingest clock.

    One row per firing (sensor_id, deadline_ms); count them per deadline for
    fire counts. The ingest clock is ``arrived_at``, watermarked so pending
    deadlines fire as arrival time passes them.
    """
    prepare_streaming(requests.sparkSession)
    usable = requests.where(F.col("deadline_ms").isNotNull()).withWatermark("arrived_at", delay)
    staged = usable.select(
        "sensor_id", "deadline_ms", "action", "request_id", "arrived_at", F.unix_micros("arrived_at").alias("clock_us")
    )
    return staged.groupBy("sensor_id", "deadline_ms").transformWithStateInPandas(
        SetDeleteDeadlines("clock_us", ["clock_us", "request_id"], "action", ["sensor_id", "deadline_ms"]),
        "sensor_id string, deadline_ms long",
        "Append",
        "EventTime",
    )
