"""Every job against its reference SQL in DuckDB, on the odd-rows copy and sf0.001."""

import pytest

from tests.oracle import assert_same, data_dir, duck
from tidewater.plans import (
    corrections,
    feeds,
    files,
    joins,
    kafka,
    lateness,
    levels,
    readings,
    sensor_history,
    sensors,
    timers,
    windows,
    words,
)

CASES = [
    (corrections.late_window_corrections_job, corrections.WINDOW_CORRECTIONS_SQL),
    (sensor_history.source_reconciliation_job, sensor_history.SOURCE_RECONCILIATION_SQL),
    (sensor_history.hourly_level_averages_job, sensor_history.HOURLY_AVERAGES_SQL),
    (sensor_history.sensor_level_outliers_job, sensor_history.LEVEL_OUTLIERS_SQL),
    (sensors.deadline_watchdog_job, sensors.WATCHDOG_SQL),
    (sensors.sensor_latest_levels_job, sensors.LATEST_LEVELS_SQL),
    (sensors.pump_level_response_job, sensors.PUMP_RESPONSE_SQL),
    (sensors.tag_level_windows_job, sensors.TAG_WINDOWS_SQL),
    (files.landed_file_copies_job, files.LANDED_FILE_COPIES_SQL),
    (feeds.rejected_output_lines_job, feeds.REJECTED_OUTPUT_LINES_SQL),
    (levels.socket_top_levels_job, levels.SOCKET_TOP_LEVELS_SQL),
    (levels.top_levels_sliding_job, levels.TOP_LEVELS_SLIDING_SQL),
    (levels.window_value_counts_job, levels.LEVEL_COUNTS_SLIDING_SQL),
    (levels.window_top_n_report_job, levels.TOP_LEVELS_REPORT_SQL),
    (levels.kafka_top_levels_job, levels.KAFKA_TOP_LEVELS_SQL),
    (lateness.tumbling_event_window_collect_job, lateness.MONOTONIC_WINDOW_COLLECT_SQL),
    (lateness.out_of_order_window_collect_job, lateness.BOUNDED_DELAY_WINDOW_COLLECT_SQL),
    (lateness.watermark_per_row_audit_job, lateness.ROW_WATERMARKS_SQL),
    (lateness.watermark_periodic_audit_job, lateness.PERIODIC_WATERMARKS_SQL),
    (lateness.sensor_lateness_profile_job, lateness.SENSOR_LATENESS_SQL),
    (lateness.allowed_lateness_windows_job, lateness.LATENESS_FIRINGS_SQL),
    (lateness.allowed_lateness_final_windows_job, lateness.LATENESS_FINAL_WINDOWS_SQL),
    (lateness.late_rows_side_output_job, lateness.LATE_ROWS_SQL),
    (lateness.lateness_class_counts_job, lateness.LATENESS_CLASS_COUNTS_SQL),
    (windows.sliding_event_window_counts_job, windows.SLIDING_EVENT_COUNTS_SQL),
    (windows.sensor_level_stats_tumbling_job, windows.LEVEL_STATS_TUMBLING_SQL),
    (windows.window_reduce_concat_job, windows.INGEST_WINDOW_CONCAT_SQL),
    (windows.window_aggregate_sum_job, windows.INGEST_WINDOW_TS_SUM_SQL),
    (windows.window_aggregate_bounds_job, windows.INGEST_WINDOW_TS_SUM_TEXT_BOUNDS_SQL),
    (windows.window_reduce_bounds_job, windows.INGEST_WINDOW_CONCAT_TEXT_BOUNDS_SQL),
    (windows.window_collect_rows_job, windows.INGEST_WINDOW_ROWS_SQL),
    (windows.sliding_ingest_window_counts_job, windows.SLIDING_INGEST_COUNTS_SQL),
    (windows.pump_window_totals_job, windows.PUMP_WINDOW_TOTALS_SQL),
    (windows.session_window_gap_job, windows.INGEST_SESSIONS_SQL),
    (windows.session_window_dynamic_job, windows.DYNAMIC_GAP_SESSIONS_SQL),
    (windows.event_time_sessions_job, windows.EVENT_SESSIONS_SQL),
    (windows.count_window_sliding_job, windows.SLIDING_COUNT_WINDOWS_SQL),
    (windows.count_window_tumbling_job, windows.TUMBLING_COUNT_WINDOWS_SQL),
    (words.socket_word_count_running_job, words.FEED_RUNNING_WORD_COUNTS_SQL),
    (words.socket_word_count_final_job, words.FEED_WORD_COUNTS_SQL),
    (words.file_word_count_job, words.FILE_WORD_COUNTS_SQL),
    (words.file_word_count_running_job, words.FILE_RUNNING_WORD_COUNTS_SQL),
    (words.tokenize_lines_job, words.FEED_TOKENS_SQL),
    (words.words_top_n_per_window_job, words.WINDOW_TOP_WORDS_SQL),
    (kafka.kafka_sensor_ingest_job, kafka.KAFKA_SENSOR_INGEST_SQL),
    (kafka.kafka_replay_audit_job, kafka.KAFKA_REPLAY_AUDIT_SQL),
    (feeds.kafka_value_forward_job, feeds.KAFKA_VALUE_RECORDS_SQL),
    (feeds.kafka_keyed_forward_job, feeds.KAFKA_KEYED_RECORDS_SQL),
    (feeds.exactly_once_kafka_forward_job, feeds.FORWARDED_RECORDS_SQL),
    (feeds.sensor_jdbc_append_job, feeds.JDBC_ROWS_SQL),
    (feeds.parse_sensor_lines_job, feeds.PARSED_SENSOR_LINES_SQL),
    (feeds.sensor_line_quarantine_job, feeds.SENSOR_LINE_QUARANTINE_SQL),
    (kafka.kafka_sensor_quarantine_job, kafka.KAFKA_SENSOR_QUARANTINE_SQL),
    (windows.dynamic_gap_rejects_job, windows.DYNAMIC_GAP_REJECTS_SQL),
    (feeds.short_sensor_line_quarantine_job, feeds.SHORT_SENSOR_LINES_SQL),
    (feeds.sender_line_quarantine_job, feeds.SHORT_SENDER_LINES_SQL),
    (feeds.number_line_quarantine_job, feeds.BAD_NUMBER_LINES_SQL),
    (feeds.feed_line_quarantine_job, feeds.REJECTED_FEED_LINES_SQL),
    (feeds.socket_feed_router_job, feeds.FEED_ROUTER_SQL),
    (feeds.sensor_route_side_outputs_job, feeds.ROUTED_SENDER_LINES_SQL),
    (feeds.number_parity_partition_job, feeds.NUMBER_PARITY_SQL),
    (feeds.union_all_streams_job, feeds.UNION_ALL_LINES_SQL),
    (feeds.hourly_file_archive_job, feeds.HOURLY_ARCHIVE_SQL),
    (readings.sensor_id_projection_job, readings.SENSOR_IDS_SQL),
    (readings.sensor_flatmap_filter_job, readings.FLATMAP_SQL),
    (readings.key_by_partition_job, readings.ALL_READINGS_SQL),
    (readings.readings_redelivery_dedup_job, readings.FIRST_ARRIVALS_SQL),
    (readings.sensor_running_level_sum_job, readings.RUNNING_LEVEL_SUM_SQL),
    (readings.connect_tagged_job, readings.TAGGED_STREAMS_SQL),
    (joins.full_history_join_job, joins.TAG_HISTORY_SQL),
    (joins.window_join_job, joins.WINDOW_JOIN_SQL),
    (joins.interval_join_job, joins.INTERVAL_JOIN_SQL),
    (joins.interval_join_late_outputs_job, joins.INTERVAL_JOIN_LATE_OUTPUTS_SQL),
    (joins.pump_interval_totals_job, joins.PUMP_INTERVAL_TOTALS_SQL),
    (joins.window_join_live_job, joins.WINDOW_JOIN_LIVE_SQL),
    (timers.event_time_deadline_alerts_job, timers.EVENT_DEADLINES_SQL),
    (timers.processing_time_deadline_alerts_job, timers.INGEST_DEADLINES_SQL),
    (timers.deadline_cancel_alerts_job, timers.SET_DELETE_FIRES_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, query):
    base, con = dataset
    assert_same(job(spark, base), con, query)


def test_kafka_values_decode_valid_utf8_exactly(spark):
    base = data_dir("odd")
    got = kafka.kafka_value_read_job(spark, base)
    valid = got.join(
        spark.read.parquet(f"{base}/kafka_records.parquet")
        .selectExpr("topic", "partition", "offset", "is_valid_utf8(cast(value as string)) AS ok")
        .dropDuplicates(["topic", "partition", "offset"]),
        ["topic", "partition", "offset"],
    )
    assert got.count() == spark.read.parquet(f"{base}/kafka_records.parquet").count()
    assert_same(valid.where("ok IS NULL OR ok").drop("ok"), duck(base), kafka.KAFKA_VALID_VALUES_SQL)
    bad = valid.where("NOT ok").collect()
    assert bad and all("�" in r["value"] for r in bad)


def test_live_processing_time_windows_count_every_row(spark):
    base = data_dir("sf0.001")
    out = windows.live_processing_time_windows_job(spark, base)
    total = out.agg({"row_count": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{base}/readings.parquet").count()
    assert out.select("sensor_id").distinct().count() == out.count()


def test_number_parity_rows_sit_in_named_partition(spark):
    out = feeds.number_parity_partition_job(spark, data_dir("odd"))
    assert out.rdd.getNumPartitions() == 2
    from pyspark.sql import functions as F

    placed = out.withColumn("_pid", F.spark_partition_id()).where(F.col("_pid") != F.col("partition"))
    assert placed.count() == 0


def test_key_by_partition_keeps_each_sensor_in_one_partition(spark):
    from pyspark.sql import functions as F

    out = readings.key_by_partition_job(spark, data_dir("odd")).withColumn("_pid", F.spark_partition_id())
    spread = out.groupBy("sensor_id").agg(F.countDistinct("_pid").alias("n")).where("n > 1")
    assert spread.count() == 0
