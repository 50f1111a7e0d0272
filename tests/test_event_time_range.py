"""Event times at both ends of the 64-bit range, on made-up rows."""

from pyspark.sql import functions as F

from tidewater.plans import joins, lateness, levels, timers
from tidewater.plans.common import timed_readings

LOW, HIGH = -(1 << 63), (1 << 63) - 1
TIMES = [100, 10**13, 9 * 10**15, LOW, HIGH, 5, HIGH - 2, LOW + 2]


def _readings(spark):
    rows = [(i, i, "a", str(t), 1) for i, t in enumerate(TIMES)]
    df = spark.createDataFrame(rows, "seq long, reading_id long, sensor_id string, ts string, vc int")
    return df.withColumn("arrived_at", F.timestamp_seconds("seq"))


def _pumps(spark):
    rows = [(i, "a", t, 2) for i, t in enumerate([HIGH - 1, LOW + 1, 10**13 + 3, 104])]
    df = spark.createDataFrame(rows, "event_seq long, sensor_id string, t long, v int")
    return df.withColumn("arrived_at", F.timestamp_seconds("event_seq"))


def test_every_reading_meets_its_watermark(spark):
    got = {r.seq: r for r in lateness.watermark_per_row_audit(_readings(spark)).collect()}
    assert set(got) == set(range(len(TIMES)))
    assert [got[i].event_ms for i in range(3)] == [t * 1000 for t in TIMES[:3]]
    assert [got[i].watermark_ms for i in (1, 2, 3)] == [t * 1000 - 3001 for t in TIMES[:3]]
    assert got[4].behind_ms < 0 < got[5].behind_ms
    assert got[3].behind_ms == got[7].behind_ms == HIGH  # further apart than 64 bits can tell


def test_joins_over_the_whole_range(spark):
    readings, pumps = _readings(spark), _pumps(spark)
    near = {(i, j) for i, t in enumerate(TIMES) for j, p in enumerate([HIGH - 1, LOW + 1, 10**13 + 3, 104]) if abs(t - p) <= 3}
    pairs = joins.readings_pumps_interval_join(readings, pumps)
    assert {(r.seq, r.event_seq) for r in pairs.collect()} == near and len(near) == 5
    totals = {r.seq: r.pump_count for r in joins.pump_interval_totals(readings, pumps).collect()}
    assert totals == {i: sum(s == i for s, _ in near) for i in range(len(TIMES))}
    windows = joins.readings_pumps_window_join(readings, pumps).collect()
    assert {(r.seq, r.event_seq) for r in windows} == {(0, 3)}
    assert joins.window_join_live(readings, pumps).count() == 0  # the reading's window has closed
    late = joins.interval_join_late_outputs(readings, pumps)
    assert late.where("output != 'joined'").count() > 0


def test_far_times_close_windows(spark):
    readings = _readings(spark)
    assert {r.seq for r in lateness.late_rows_side_output(readings).collect()} == {5}
    assert lateness.allowed_lateness_windows(readings).count() == 1
    assert lateness.watermark_periodic_audit(readings).count() == len(TIMES)
    alerts = [r.deadline_ms for r in timers.event_time_deadline_alerts(readings).collect()]
    assert {105_000, 10_000, 10**16 + 5000, 9 * 10**18 + 5000} <= set(alerts)
    lines = spark.createDataFrame([(1, "sensor", f"a,{HIGH},1"), (2, "sensor", "a,7,3")], "seq long, feed string, line string")
    assert levels.socket_top_levels(lines.withColumn("arrived_at", F.timestamp_seconds("seq"))).count() == 0
    assert timed_readings(readings).count() == 2
