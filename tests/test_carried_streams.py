"""Streams that carry their own tables give the batch results, also when stopped and started again halfway."""

import time

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir, spark_rows
from tests.streams import land_in_chunks
from tidewater.plans import joins, lateness, sensors, windows
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.sources.text import stream_landed_table
from tidewater.streaming import carried
from tidewater.streaming.two_inputs import deadline_watchdog

FAR_S = 4_102_444_800  # a made-up row long after all others closes every window


@pytest.fixture(scope="module")
def readings(spark):
    rows = read_table(spark, data_dir("sf0.001"), "readings").where("seq % 2 = 0")
    far = spark.createDataFrame([(10**12, 10**12, "far", str(FAR_S), 1)], "seq long, reading_id long, sensor_id string, ts string, vc int")
    return rows.unionByName(far.withColumn("arrived_at", F.timestamp_seconds(F.lit(FAR_S)))).cache()


def run_in_two_parts(rows, order, schema, start):
    """Run ``start(stream)`` over the first half of the rows, and again after the second half has landed."""
    middle = rows.approxQuantile("_order", [0.5], 0.0)[0]
    parts = [rows.where(F.col("_order") <= middle).drop("_order"), rows.where(F.col("_order") > middle).drop("_order")]
    folder = land_in_chunks(parts[0], order, 2)
    for i, part in enumerate(parts):
        if i:
            land_in_chunks(part, order, 2, folder, start=2)
        query = start(stream_landed_table(rows.sparkSession, folder, schema, 1))
        query.awaitTermination()
        assert query.exception() is None


def by_seq(readings):
    return readings.withColumn("_order", F.col("seq"))


def test_windows_fire_again_for_each_straggler(spark, readings, tmp_path):
    out, late, *own = (str(tmp_path / n) for n in ("out", "late", "state", "checkpoint"))
    run_in_two_parts(by_seq(readings), ["seq"], SCHEMAS["readings"], lambda s: carried.start_allowed_lateness(s, out, late, *own))
    got = spark.read.parquet(out).drop("batch_id")
    want = lateness.allowed_lateness_windows(readings).where("sensor_id != 'far'")
    assert want.where("firing > 0").count() > 0 and spark_rows(got) == spark_rows(want)
    assert {r.seq for r in spark.read.parquet(late).collect()} == {r.seq for r in lateness.late_rows_side_output(readings).collect()}


def test_every_row_carries_its_watermark(spark, readings, tmp_path):
    out, *own = (str(tmp_path / n) for n in ("out", "state", "checkpoint"))
    run_in_two_parts(by_seq(readings), ["seq"], SCHEMAS["readings"], lambda s: carried.start_lateness_audit(s, out, *own))
    assert spark_rows(spark.read.parquet(out).drop("batch_id")) == spark_rows(lateness.watermark_per_row_audit(readings))


def test_joined_and_late_rows_have_their_own_outputs(spark, readings, tmp_path):
    pumps = read_table(spark, data_dir("sf0.001"), "pump_events")
    rows = joins.interleaved(readings.where("sensor_id != 'far'"), pumps).drop("v").cache()
    dirs = [str(tmp_path / n) for n in ("joined", "left", "right", "state", "checkpoint")]
    ordered = rows.withColumn("_order", F.unix_micros("arrived_at"))
    run_in_two_parts(ordered, ["arrived_at", "side", "id"], rows.schema, lambda s: carried.start_interval_join(s, *dirs))
    want = joins.interval_join_late_outputs(readings.where("sensor_id != 'far'"), pumps)
    joined = spark.read.parquet(dirs[0]).select("sensor_id", "seq", "event_seq")
    assert spark_rows(joined) == spark_rows(want.where("output = 'joined'").select("sensor_id", "seq", "event_seq"))
    for folder, name, column in ((dirs[1], "left_late", "seq"), (dirs[2], "right_late", "event_seq")):
        expected = {r[0] for r in want.where(F.col("output") == name).select(column).collect()}
        assert expected and {r.id for r in spark.read.parquet(folder).collect()} == expected


def test_sessions_merge_when_a_row_bridges_them(spark, readings, tmp_path):
    out, late, *own = (str(tmp_path / n) for n in ("out", "late", "state", "checkpoint"))
    run_in_two_parts(by_seq(readings), ["seq"], SCHEMAS["readings"], lambda s: carried.start_dynamic_sessions(s, out, late, *own))
    want = windows.session_window_dynamic(readings).where("sensor_id != 'far'")
    assert want.where("row_count > 1").count() > 0 and spark.read.parquet(late).count() == 0
    assert spark_rows(spark.read.parquet(out).drop("batch_id")) == spark_rows(want)


def test_latest_levels_never_go_back(spark, readings, tmp_path):
    table = carried.CarriedTable(str(tmp_path / "levels"), "sensor_id string, event_s long, vc int")
    start = lambda s: carried.start_latest_levels(sensors.reported_levels(s), table, str(tmp_path / "checkpoint"))
    run_in_two_parts(by_seq(readings), ["seq"], SCHEMAS["readings"], start)
    assert spark_rows(table.before(spark, 10**9)) == spark_rows(sensors.latest_levels(sensors.reported_levels(readings)))


def test_missed_deadline_is_reported_on_an_idle_stream_after_a_restart(spark, tmp_path):
    now = int(time.time() * 1000)
    # Made-up requests: one is answered, one cancelled, two wait for nothing.
    requests = [(1, "a", "set", now + 60_000), (2, "b", "set", now + 70_000), (3, "b", "delete", now + 70_000), (4, "c", "set", now + 15_000), (5, "c", "set", now - 5)]
    asked = spark.createDataFrame([(*r, now + r[0]) for r in requests], "request_id long, sensor_id string, action string, deadline_ms long, at long")
    asked = asked.withColumn("arrived_at", F.timestamp_millis("at")).drop("at")
    heard = spark.createDataFrame([(1, 1, "a", "0", 1, now + 9)], "seq long, reading_id long, sensor_id string, ts string, vc int, at long")
    heard = heard.withColumn("arrived_at", F.timestamp_millis("at")).drop("at")
    folders = land_in_chunks(asked, ["request_id"], 1), land_in_chunks(heard, ["seq"], 1)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run(until):
        streams = [stream_landed_table(spark, f, SCHEMAS[t], 1) for f, t in zip(folders, ("timer_requests", "readings"), strict=True)]
        query = deadline_watchdog(*streams).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        query = query.trigger(processingTime="1 second").start()
        try:
            for _ in range(90):
                time.sleep(1)
                assert query.exception() is None
                found = {r.request_id: r.outcome for r in spark.read.schema("request_id long, outcome string").parquet(out).collect()}
                if until <= set(found):
                    return found
        finally:
            query.stop()
        raise AssertionError(found)

    assert run({1, 2, 5}).items() >= {1: "met", 2: "cancelled", 5: "missed"}.items()
    assert run({1, 2, 4, 5})[4] == "missed"
