"""Laws the jobs promise, checked on the odd-rows copy."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir, spark_rows
from tidewater.plans import feeds, lateness, levels, readings, windows, words
from tidewater.plans.common import timed_readings
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark):
    base = data_dir("odd")
    return {t: read_table(spark, base, t) for t in ("readings", "socket_lines", "text_files")}


def test_lateness_classes_add_up_to_the_timed_rows(odd):
    counts = lateness.lateness_class_counts(odd["readings"]).agg(
        F.sum(F.col("on_time") + F.col("refire") + F.col("late"))
    ).first()[0]
    assert counts == timed_readings(odd["readings"]).count()


def test_final_windows_equal_last_firing(odd):
    firings = lateness.allowed_lateness_windows(odd["readings"])
    last = firings.groupBy("sensor_id", "window_start").agg(F.max_by(F.struct("row_count", "vc_sum"), "firing").alias("f"))
    last = last.select("sensor_id", "window_start", "f.row_count", "f.vc_sum")
    assert spark_rows(last) == spark_rows(lateness.allowed_lateness_final_windows(odd["readings"]))


def test_watermark_never_decreases_along_arrival(odd):
    from pyspark.sql import Window

    audit = lateness.watermark_per_row_audit(odd["readings"]).where(F.col("watermark_ms").isNotNull())
    prev = F.lag("watermark_ms").over(Window.orderBy("seq"))
    assert audit.withColumn("_p", prev).where(F.col("watermark_ms") < F.col("_p")).count() == 0


def test_routes_are_disjoint_and_complete(odd):
    routed = feeds.sensor_route_side_outputs(odd["socket_lines"])
    parts = [feeds.route_outputs(routed, r).count() for r in ("s1", "s2", "main")]
    assert sum(parts) == routed.count() == routed.select("seq").distinct().count()


def test_word_counts_sum_to_token_count(odd):
    total = words.socket_word_count_final(odd["socket_lines"]).agg(F.sum("count")).first()[0]
    assert total == words.tokenize_lines(odd["socket_lines"]).count()
    running = words.socket_word_count_running(odd["socket_lines"])
    final = running.groupBy("word").agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    assert final.where(F.col("count") != F.col("n")).count() == 0


def test_window_value_counts_sum_to_window_rows(odd):
    counts = levels.window_value_counts(odd["readings"]).agg(F.sum("count")).first()[0]
    timed = timed_readings(odd["readings"]).where(F.col("vc").isNotNull()).count()
    assert counts == 2 * timed


def test_window_rows_match_row_count(odd):
    out = windows.window_collect_rows(odd["readings"])
    assert out.where(F.size("rows") != F.col("row_count")).count() == 0
    assert out.agg(F.sum("row_count")).first()[0] == odd["readings"].count()


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    jobs = [
        lambda: levels.socket_top_levels(odd["socket_lines"]),
        lambda: readings.sensor_running_level_sum(odd["readings"]),
        lambda: windows.session_window_gap(odd["readings"]),
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([spark_rows(job()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
