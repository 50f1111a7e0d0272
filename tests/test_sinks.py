"""Outputs: record headers, retried appends, and folders per feed and route."""

import tempfile

import pytest

from tests.oracle import data_dir
from tidewater.plans import feeds
from tidewater.sinks.jdbc import append_missing
from tidewater.sinks.kafka import sink_records
from tidewater.sources.tables import read_table


def test_records_carry_their_seq_as_a_header(spark):
    lines = read_table(spark, data_dir("odd"), "socket_lines")
    for records in (feeds.kafka_value_records(lines), feeds.kafka_keyed_records(lines)):
        sent = sink_records(records)
        assert sent.columns == ["key", "value", "headers"]
        # Every record twice, as after a repeated batch.
        assert feeds.delivered_once(sent.unionAll(sent)).count() == records.select("seq").distinct().count() > 0


def test_a_retried_append_repeats_no_row(spark):
    table = tempfile.mkdtemp(prefix="table-")
    rows = spark.range(20).withColumnRenamed("id", "seq")
    rows.limit(0).write.mode("overwrite").parquet(table)
    failures = [7, 3]

    def write(df):
        if failures:
            df.orderBy("seq").limit(failures.pop()).write.mode("append").parquet(table)
            raise OSError("made up for the test: the connection broke half way")
        df.write.mode("append").parquet(table)

    written = lambda: spark.read.parquet(table)
    append_missing(rows, "seq", write, written, backoff_s=0)
    append_missing(rows, "seq", write, written, backoff_s=0, resumed=True)
    assert sorted(r["seq"] for r in written().collect()) == list(range(20))
    failures += [1, 1]
    with pytest.raises(OSError):
        append_missing(rows, "seq", write, written, retries=1, backoff_s=0)


def test_every_line_lands_with_its_feed_or_in_quarantine(spark):
    lines = read_table(spark, data_dir("odd"), "socket_lines")
    out = tempfile.mkdtemp(prefix="feeds-")
    feeds.write_feeds(lines, out)
    parsed, rejected = spark.read.parquet(f"{out}/parsed"), spark.read.parquet(f"{out}/quarantine")
    assert parsed.count() + rejected.count() == lines.count()
    assert rejected.count() and not rejected.where("line is null or reason is null").count()


def test_routes_are_written_apart(spark):
    routed = feeds.sensor_route_side_outputs(read_table(spark, data_dir("odd"), "socket_lines"))
    out = tempfile.mkdtemp(prefix="routes-") + "/out"
    feeds.write_routes(routed, out)
    for route in ("s1", "s2", "main"):
        assert spark.read.parquet(f"{out}/route={route}").count() == feeds.route_outputs(routed, route).count()
