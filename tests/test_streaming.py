"""Streaming forms against the batch jobs, restarts, and sink round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import data_dir, spark_rows
from tests.streams import land_in_chunks, run_to_end, run_to_table
from tidewater.plans import feeds, readings, windows, words
from tidewater.sinks.jdbc import append_jdbc
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.sources.text import stream_landed_table
from tidewater.streaming import file_ingest, jobs


def _stream(spark, table, df, chunks=4, order=("seq",)):
    folder = land_in_chunks(df, list(order), chunks)
    return stream_landed_table(spark, folder, SCHEMAS[table], max_files_per_trigger=1)


def test_word_counts_stream_equals_batch(spark):
    lines = read_table(spark, data_dir("sf0.001"), "socket_lines")
    out = run_to_end(jobs.word_counts(_stream(spark, "socket_lines", lines)), "wc_final", "complete")
    assert spark_rows(out) == spark_rows(words.socket_word_count_final(lines))


def test_running_word_counts_stream_equals_batch(spark):
    lines = read_table(spark, data_dir("sf0.001"), "socket_lines")
    out = run_to_end(jobs.running_word_counts(_stream(spark, "socket_lines", lines)), "wc_running")
    assert spark_rows(out) == spark_rows(words.socket_word_count_running(lines))


def test_running_level_sums_survive_a_restart(spark):
    rows = read_table(spark, data_dir("sf0.001"), "readings")
    folder = tempfile.mkdtemp(prefix="landed-")
    checkpoint, table = tempfile.mkdtemp(prefix="ckpt-"), tempfile.mkdtemp(prefix="sums-")
    first, second = rows.where("seq < 300000"), rows.where("seq >= 300000")
    land_in_chunks(first, ["seq"], 2, folder, 0)
    stream = stream_landed_table(spark, folder, SCHEMAS["readings"], 1)
    assert run_to_table(jobs.running_level_sums(stream), table, checkpoint).count() == first.count()
    land_in_chunks(second, ["seq"], 2, folder, 10)
    stream = stream_landed_table(spark, folder, SCHEMAS["readings"], 1)
    both = run_to_table(jobs.running_level_sums(stream), table, checkpoint)
    assert spark_rows(both) == spark_rows(readings.sensor_running_level_sum(rows))


def test_first_arrivals_stream_equals_batch(spark):
    rows = read_table(spark, data_dir("sf0.001"), "readings")
    out = run_to_end(jobs.first_arrivals(_stream(spark, "readings", rows)), "firsts")
    assert spark_rows(out) == spark_rows(readings.readings_redelivery_dedup(rows))


def test_count_windows_stream_equals_batch(spark):
    rows = read_table(spark, data_dir("sf0.001"), "readings")
    sliding = run_to_end(jobs.count_windows(_stream(spark, "readings", rows), 5, 2), "cw_sliding")
    assert spark_rows(sliding) == spark_rows(windows.count_window_sliding_job_df(rows))
    tumbling = run_to_end(jobs.count_windows(_stream(spark, "readings", rows), 5, 5), "cw_tumbling")
    assert spark_rows(tumbling) == spark_rows(windows.count_window_tumbling_df(rows))


def _in_order_lines(spark, n=80):
    # Made-up sensor lines in event-time order, so no row is ever late.
    rows = [(i, "sensor", f"s{i % 3},{1_772_352_000 + i},{(i * 7) % 5}") for i in range(n)]
    rows.append((n, "sensor", f"s0,{1_772_352_000 + 10_000},1"))  # far-future row closes every window
    df = spark.createDataFrame(rows, "seq long, feed string, line string")
    return df.withColumn("arrived_at", F.timestamp_seconds(F.lit(1_772_352_000) + F.col("seq"))).select(
        "seq", "feed", "arrived_at", "line"
    )


def test_top_levels_stream_equals_batch_without_stragglers(spark):
    from tidewater.plans import levels

    lines = _in_order_lines(spark)
    out = run_to_end(jobs.top_levels(_stream(spark, "socket_lines", lines, 5)), "top_stream")
    batch = levels.socket_top_levels(lines).where(F.col("window_start") < F.timestamp_seconds(F.lit(1_772_352_000 + 9_990)))
    assert spark_rows(out) == spark_rows(batch)


def test_deadline_alerts_stream_fire_like_batch(spark):
    from tidewater.plans import timers

    lines = _in_order_lines(spark)
    rows = lines.select(
        "seq",
        F.col("seq").alias("reading_id"),
        F.split("line", ",")[0].alias("sensor_id"),
        F.split("line", ",")[1].alias("ts"),
        F.split("line", ",")[2].cast("int").alias("vc"),
        "arrived_at",
    )
    out = run_to_end(jobs.deadline_alerts(_stream(spark, "readings", rows, 5)), "alerts")
    assert spark_rows(out) == spark_rows(timers.event_time_deadline_alerts(rows))


def test_file_ingest_restart_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    table, checkpoint = tempfile.mkdtemp(prefix="table-"), tempfile.mkdtemp(prefix="ckpt-")
    os.makedirs(os.path.join(root, "notes"))

    def land(name, text, stamp):
        path = os.path.join(root, "notes", name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        os.utime(path, (stamp, stamp))

    land("a.txt", "one two\r\n\nthree\n", 1_700_000_000)
    file_ingest.ingest_available(spark, root, table, checkpoint, path_root=root)
    land("b.txt", "four", 1_700_000_100)
    file_ingest.ingest_available(spark, root, table, checkpoint, path_root=root)
    file_ingest.ingest_available(spark, root, table, checkpoint, path_root=root)
    got = sorted((r.path, r.line_no, r.line) for r in file_ingest.ingested_table(spark, table).collect())
    assert got == [
        ("/notes/a.txt", 1, "one two\r"),
        ("/notes/a.txt", 2, ""),
        ("/notes/a.txt", 3, "three"),
        ("/notes/b.txt", 1, "four"),
    ]
    exact = spark.sql("SELECT '/notes/a.txt' AS path, TIMESTAMP '2024-05-01 10:00:00.123456' AS modified_at")
    rows = file_ingest.with_exact_times(file_ingest.ingested_table(spark, table), exact)
    assert rows.columns == ["path", "line_no", "line", "modified_at"]
    times = {r.path: r.t for r in rows.select("path", F.unix_micros("modified_at").alias("t")).collect()}
    assert times["/notes/a.txt"] % 1_000_000 == 123_456 and times["/notes/b.txt"] % 1_000 == 0


def test_jdbc_append_round_trip_on_embedded_derby(spark):
    lines = read_table(spark, data_dir("sf0.001"), "socket_lines")
    rows = feeds.sensor_jdbc_rows(lines)
    url = f"jdbc:derby:memory:ws{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc(rows, url, "ws", props, batch_rows=3)
    back = spark.read.jdbc(url, "ws", properties=props)
    assert spark_rows(back.select("seq", "id", "ts")) == spark_rows(rows)


def _in_order_pairs(spark):
    # Made-up readings and pump events in event-time order, so nothing is late.
    base = 1_772_352_000
    reads = [(i, i, f"s{i % 2}", str(base + i), i % 7, base + i) for i in range(40)]
    pumps = [(100 + i, f"s{i % 3}", base + i + (i % 4) - 1, i, base + i) for i in range(40)]
    r = spark.createDataFrame(reads, "seq long, reading_id long, sensor_id string, ts string, vc int, at long")
    p = spark.createDataFrame(pumps, "event_seq long, sensor_id string, t long, v int, at long")
    r = r.withColumn("arrived_at", F.timestamp_seconds("at")).drop("at")
    p = p.withColumn("arrived_at", F.timestamp_seconds("at")).drop("at")
    return r, p


def test_interval_and_window_join_streams_equal_batch(spark):
    from tidewater.plans import joins

    r, p = _in_order_pairs(spark)
    rs = _stream(spark, "readings", r, 4)
    ps = _stream(spark, "pump_events", p, 4, order=("event_seq",))
    out = run_to_end(jobs.interval_join(rs, ps), "ij_stream")
    assert spark_rows(out) == spark_rows(joins.readings_pumps_interval_join(r, p))
    rs = _stream(spark, "readings", r, 4)
    ps = _stream(spark, "pump_events", p, 4, order=("event_seq",))
    out = run_to_end(jobs.window_join(rs, ps, delay="10 seconds"), "wj_stream")
    batch = joins.readings_pumps_window_join(r, p).select("sensor_id", "window_start", "seq", "event_seq")
    assert spark_rows(out) == spark_rows(batch)


def test_kafka_ingest_stream_equals_batch(spark):
    from tidewater.plans import kafka

    records = read_table(spark, data_dir("sf0.001"), "kafka_records")
    stream = _stream(spark, "kafka_records", records, 4, order=("kafka_ts", "topic", "partition", "offset"))
    out = run_to_end(jobs.kafka_ingest(stream), "kafka_stream").where("ok").select(
        "topic", "partition", "offset", "sensor_id", F.timestamp_seconds("event_s").alias("event_time"), "vc"
    )
    assert spark_rows(out) == spark_rows(kafka.kafka_sensor_ingest(records))


def test_window_collect_and_final_windows_streams_equal_batch(spark):
    from tidewater.plans import lateness

    r, _ = _in_order_pairs(spark)
    sentinel = spark.createDataFrame(
        [(999, 999, "s0", str(1_772_352_000 + 10_000), 1)], "seq long, reading_id long, sensor_id string, ts string, vc int"
    ).withColumn("arrived_at", F.timestamp_seconds(F.lit(1_772_352_000 + 10_000)))
    rows = r.unionByName(sentinel)
    cutoff = F.timestamp_seconds(F.lit(1_772_352_000 + 9_990))
    out = run_to_end(jobs.window_collect(_stream(spark, "readings", rows, 4)), "wc_stream")
    batch = lateness.tumbling_event_window_collect(rows).where(F.col("window_start") < cutoff)
    assert spark_rows(out) == spark_rows(batch)
    out = run_to_end(jobs.final_windows(_stream(spark, "readings", rows, 4)), "final_stream")
    batch = lateness.allowed_lateness_final_windows(rows).where(F.col("window_start") < cutoff)
    assert spark_rows(out) == spark_rows(batch)


def test_ingest_sessions_stream_equal_batch(spark):
    r, _ = _in_order_pairs(spark)
    gaps = r.withColumn("arrived_at", F.timestamp_seconds(F.lit(1_772_352_000) + F.col("seq") * F.lit(3) + (F.col("seq") % 4) * 2))
    sentinel = spark.createDataFrame(
        [(999, 999, "s0", "1", 1)], "seq long, reading_id long, sensor_id string, ts string, vc int"
    ).withColumn("arrived_at", F.timestamp_seconds(F.lit(1_772_352_000 + 10_000)))
    rows = gaps.unionByName(sentinel)
    out = run_to_end(jobs.ingest_sessions(_stream(spark, "readings", rows, 4)), "sessions_stream")
    batch = windows.session_window_gap(rows).where(F.col("session_start") < F.timestamp_seconds(F.lit(1_772_352_000 + 9_000)))
    assert spark_rows(out) == spark_rows(batch)


def test_late_split_routes_by_batch_watermark(spark):
    from tidewater.plans.common import timed_readings
    from tidewater.streaming.late_split import parquet_sink, start_late_split

    rows = read_table(spark, data_dir("sf0.001"), "readings")
    folder = land_in_chunks(rows, ["seq"], 4)
    stream = timed_readings(stream_landed_table(spark, folder, SCHEMAS["readings"], 1))
    on_dir, late_dir = tempfile.mkdtemp(prefix="on-"), tempfile.mkdtemp(prefix="late-")
    q = start_late_split(
        stream, "event_ms", 3000, lambda wm: F.col("event_ms") < wm,
        parquet_sink(on_dir), parquet_sink(late_dir), tempfile.mkdtemp(prefix="ckpt-"), tempfile.mkdtemp(prefix="state-"),
    )
    q.awaitTermination()
    assert q.exception() is None
    on_time, late = spark.read.parquet(on_dir), spark.read.parquet(late_dir)
    # Expected: the same rule with the maximum of the earlier chunks.
    import numpy as np

    pdf = timed_readings(rows).orderBy("seq").toPandas()
    all_rows = rows.orderBy("seq").toPandas()
    bounds = np.linspace(0, len(all_rows), 5).astype(int)
    chunk_of = {seq: i for i in range(4) for seq in all_rows["seq"].iloc[bounds[i]:bounds[i + 1]]}
    pdf["chunk"] = pdf["seq"].map(chunk_of)
    best, expected_late = None, set()
    for i in range(4):
        part = pdf[pdf["chunk"] == i]
        if best is not None:
            expected_late |= set(part.loc[part["event_ms"] < best - 3001, "seq"])
        top = part["event_ms"].max()
        best = top if best is None else max(best, top)
    assert expected_late
    assert {r.seq for r in late.collect()} == expected_late
    assert on_time.count() + late.count() == len(pdf)


def test_deadline_requests_stream_fire_like_batch(spark):
    from tidewater.plans import timers

    requests = read_table(spark, data_dir("sf0.001"), "timer_requests")
    # A made-up request long after the last one moves the ingest clock past every deadline.
    far = spark.createDataFrame([(9_999_999_999_999, "zz", "delete", 0, 4_102_444_800)],
                                "request_id long, sensor_id string, action string, deadline_ms long, at long")
    rows = requests.unionByName(far.withColumn("arrived_at", F.timestamp_seconds("at")).drop("at"))
    stream = _stream(spark, "timer_requests", rows, 4, order=("arrived_at", "request_id"))
    fired = run_to_end(jobs.deadline_requests(stream), "deadline_requests")
    counts = fired.groupBy("sensor_id", "deadline_ms").agg(F.count(F.lit(1)).alias("fires"))
    assert spark_rows(counts) == spark_rows(timers.deadline_cancel_alerts(requests))


def test_union_and_processing_time_windows_streams_count_every_row(spark):
    lines = read_table(spark, data_dir("sf0.001"), "socket_lines")
    records = read_table(spark, data_dir("sf0.001"), "kafka_records")
    ls = _stream(spark, "socket_lines", lines, 2)
    ks = _stream(spark, "kafka_records", records, 2, order=("kafka_ts", "topic", "partition", "offset"))
    out = run_to_end(feeds.union_all_streams(ls, ks), "union_stream")
    assert spark_rows(out) == spark_rows(feeds.union_all_streams(lines, records))
    rows = read_table(spark, data_dir("sf0.001"), "readings")
    live = run_to_end(jobs.processing_time_window_counts(_stream(spark, "readings", rows, 2)), "live_windows", "complete")
    assert live.agg(F.sum("row_count")).first()[0] == rows.count()


def test_full_history_join_stream_equals_batch(spark):
    from tidewater.plans import joins

    rows = read_table(spark, data_dir("sf0.001"), "readings")
    tags = read_table(spark, data_dir("sf0.001"), "sensor_tags")
    rs = _stream(spark, "readings", rows, 2)
    ts = _stream(spark, "sensor_tags", tags, 2, order=("added_at", "sensor_id", "tag"))
    out = run_to_end(jobs.full_history_join(rs, ts), "history_stream")
    assert spark_rows(out) == spark_rows(joins.sensor_tag_history(rows, tags))


def test_lagging_kafka_partition_loses_no_record(spark):
    # Made-up records: partition 1 is two hours behind partition 0, and one run is read again.
    def record(partition, offset, seconds):
        return ("sensor-raw", partition, offset, seconds, None, bytearray(f"s{partition},{offset},1", "utf-8"))

    rows = [record(0, i, 1_772_360_000 + i) for i in range(6)] + [record(1, i, 1_772_352_000 + i) for i in range(6)]
    rows += [record(0, i, 1_772_360_000 + i) for i in range(3)]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "n long, topic string, partition int, offset long, s long, key binary, value binary"
    ).withColumn("kafka_ts", F.timestamp_seconds("s"))
    folder = land_in_chunks(df.select("n", "topic", "partition", "offset", "kafka_ts", "key", "value"), ["n"], 5)
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = run_to_end(jobs.kafka_ingest(stream), "lagging_partition")
    assert sorted((r["partition"], r["offset"]) for r in out.collect()) == [(p, o) for p in (0, 1) for o in range(6)]


def test_late_readings_alert_once_and_late_copies_are_dropped(spark):
    # Made-up readings: the second batch moves the clock on by hours, the third brings a late reading and a copy.
    start = 1_772_352_000
    rows = [(0, 10, start), (1, 11, start + 9000), (2, 12, start + 60), (3, 10, start), (4, 13, start + 20_000), (5, 14, start + 30_000)]
    df = spark.createDataFrame(rows, "seq long, reading_id long, s long").select(
        "seq", "reading_id", F.lit("s1").alias("sensor_id"), F.col("s").cast("string").alias("ts"), F.lit(1).alias("vc"),
        F.timestamp_seconds(F.lit(start) + F.col("seq") * 9000).alias("arrived_at"),
    )
    folder = land_in_chunks(df, ["seq"], 6)
    stream = lambda: spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    alerts = run_to_end(jobs.deadline_alerts(stream()), "late_alerts")
    due = [start, start + 60, start + 9000, start + 20_000]
    assert sorted(r["deadline_ms"] for r in alerts.collect()) == [1000 * s + 5000 for s in due]
    firsts = run_to_end(jobs.first_arrivals(stream()), "late_copies")
    assert sorted(r["seq"] for r in firsts.collect()) == [0, 1, 2, 4, 5]
