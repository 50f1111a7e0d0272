"""Histories, late corrections and compaction on small made-up rows."""

import os

from pyspark.sql import functions as F

from tests.oracle import data_dir
from tidewater.functions.time import whole_units
from tidewater.plans import corrections, sensor_history
from tidewater.plans.sensors import tag_level_windows

LOW, HIGH = -(1 << 63), (1 << 63) - 1


def _readings(spark, rows):
    """Rows (seq, sensor_id, ts, vc); the record id equals seq."""
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts string, vc int")
    return df.withColumn("reading_id", F.col("seq"))


def test_whole_units_over_all_64_bits(spark):
    values = [LOW, LOW + 1, -3601, -3600, -1, 0, 1, 3599, 3600, HIGH]
    df = spark.createDataFrame([(v,) for v in values], "v long").select("v", whole_units("v", 3600).alias("n"))
    assert {r.v: r.n for r in df.collect()} == {v: v // 3600 for v in values}


def test_levels_carry_into_later_hours(spark):
    rows = [(1, "a", "900", 10), (2, "a", "1800", 20), (3, "a", "1800", 5), (4, "a", str(3 * 3600 + 1800), 40), (5, "b", str(LOW), 7), (6, "b", str(HIGH), 9)]
    got = {(r.sensor_id, r.hour_no): (r.known_s, r.avg_vc) for r in sensor_history.hourly_level_averages(_readings(spark, rows)).collect()}
    assert got[("a", 0)] == (2700, (900 * 10 + 1800 * 20) / 2700)
    assert got[("a", 3)] == (3600, 30.0)
    assert set(got) == {("a", 0), ("a", 3), ("b", LOW // 3600), ("b", HIGH // 3600)}


def test_forecast_uses_the_past_only_and_beats_no_change(spark):
    base = data_dir("sf0.001")
    readings = spark.read.parquet(f"{base}/readings.parquet")
    got = sensor_history.sensor_level_forecast(readings).toPandas().set_index(["sensor_id", "event_s"])
    assert got.index.is_unique and got.notna().all(axis=None) and len(got)
    assert (got.forecast - got.vc).abs().median() < (got.last_vc - got.vc).abs().median()
    cut = got.index.get_level_values("event_s").min()
    later = F.expr("try_cast(ts AS bigint)") >= F.lit(int(cut))
    changed = readings.withColumn("vc", F.when(later, F.col("vc") * 0 + 77).otherwise(F.col("vc")))
    again = sensor_history.sensor_level_forecast(changed).toPandas().set_index(["sensor_id", "event_s"])
    assert again.forecast.sort_index().equals(got.forecast.sort_index())


def test_forecast_without_levels_is_empty(spark):
    assert sensor_history.sensor_level_forecast(_readings(spark, [(1, "a", "x", 1), (2, "a", "5", None)])).count() == 0


def test_late_rows_merge_once(spark, tmp_path):
    rows = [(1, "a", "1", 1), (2, "a", "14", None), (3, "a", "2", 5), (4, "a", "15", 2), (5, "a", "3", 7), (6, "b", "4", None),
            (7, "b", str(HIGH), 1), (8, "b", str(LOW), 3), (9, "b", str(LOW), None), (10, "a", "n/a", 1)]
    arrivals = corrections.windowed_arrivals(_readings(spark, rows))
    late = arrivals.where("late")
    assert {r.seq for r in late.collect()} == {5, 6, 8, 9}
    published = corrections.window_totals(arrivals.where("not late"))
    late_dir = str(tmp_path / "late")
    corrections.merge_late_rows(late.where("seq < 8"), late_dir)
    for _ in range(2):
        corrections.merge_late_rows(late.unionByName(late), late_dir)
    merged = spark.read.parquet(late_dir)
    assert merged.count() == 4
    whole = corrections.window_totals(arrivals)
    assert sorted(map(str, corrections.corrected_windows(published, merged).collect())) == sorted(map(str, whole.collect()))
    found = {(r.sensor_id, r.window_no): tuple(r)[2:] for r in corrections.window_corrections(published, merged).collect()}
    assert found == {("a", 0): (2, 6, 1, 13), ("b", 0): (0, None, 1, None), ("b", LOW // 10): (0, None, 2, 3)}


def test_sensors_and_readings_of_a_tag_are_counted_apart(spark):
    readings = spark.createDataFrame(
        [("a", 1, "5", 3), ("a", 1, "5", 3), ("b", 1, "6", 9), ("b", 2, "7", None), ("c", 3, "8", 1), ("b", 4, "12", None)],
        "sensor_id string, reading_id long, ts string, vc int",
    )
    tags = spark.createDataFrame([("a", "X"), ("a", " x "), ("b", "x"), ("b", "y"), ("a", None)], "sensor_id string, tag string")
    found = tag_level_windows(readings, tags)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("x", 0, 2, 2, 3, 9), ("x", 10, 1, 1, None, None), ("y", 0, 1, 2, 9, 9), ("y", 10, 1, 1, None, None), (None, 0, 1, 1, 3, 3)], key=str
    )
    # No step holds a copy of each row for each thing that it counts.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
