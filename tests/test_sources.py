"""Readers: text files, Kafka options and declared table schemas."""

import os
import tempfile
import time

from tests.oracle import data_dir
from tidewater.sinks.console import show, start_console
from tidewater.sources.generated import from_elements, numbered, rate_micro_batch_stream, rate_stream
from tidewater.sources.kafka import kafka_options
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.sources.text import read_text_lines, stream_text_lines


def test_read_text_lines_keeps_file_paths(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    for name, body in (("a.txt", "x y\nz\n"), ("b.txt", "w")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = sorted((os.path.basename(r.file_path), r.value) for r in read_text_lines(spark, folder).collect())
    assert rows == [("a.txt", "x y"), ("a.txt", "z"), ("b.txt", "w")]


def test_kafka_options_read_from_earliest_with_group():
    opts = kafka_options("broker:9092", ["sensor-raw", "sensor-keyed"], "tidewater")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor-raw,sensor-keyed",
        "startingOffsets": "earliest",
        "kafka.group.id": "tidewater",
    }


def test_tables_read_with_declared_schemas(spark):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, data_dir("sf0.001"), name)
        assert df.schema == schema
        assert df.count() > 0


def test_literal_and_numbered_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, None)]
    assert [tuple(r) for r in from_elements(spark, iter(rows), "n int, t string").collect()] == rows
    assert from_elements(spark, [], "n int").count() == 0
    assert [tuple(r) for r in numbered(spark, 5, "n", 2).orderBy("index").collect()] == [(i, f"n{i}") for i in range(5)]


def test_streamed_lines_come_once_over_a_restart(spark, tmp_path):
    folder, checkpoint, found = tmp_path / "in", str(tmp_path / "checkpoint"), []
    folder.mkdir()
    for name, body in (("a.txt", "x y\r\n\nz\n"), ("b.txt", "w")):
        (folder / name).write_bytes(body.encode())
        lines = stream_text_lines(spark, str(folder), 1)
        query = lines.writeStream.foreachBatch(lambda df, _: found.extend(r.value for r in df.collect()))
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    assert sorted(found) == ["", "w", "x y\r", "z"]


def test_rate_streams_number_their_rows(spark):
    batches = []
    query = rate_micro_batch_stream(spark, 7, "r").writeStream.foreachBatch(lambda df, _: batches.append(sorted(map(tuple, df.collect())))).start()
    timed = start_console(rate_stream(spark, 50, "t", 2), "rate", rows=2)
    try:
        for _ in range(120):
            time.sleep(0.5)
            if len(batches) > 1 and any(p["numInputRows"] for p in timed.recentProgress):
                break
        assert query.exception() is None and timed.exception() is None
    finally:
        query.stop()
        timed.stop()
    assert batches[:2] == [[(i, f"r{i}") for i in part] for part in (range(7), range(7, 14))]
    assert any(p["numInputRows"] for p in timed.recentProgress)


def test_console_rows_carry_their_label(spark, capsys):
    show(numbered(spark, 3, "long" * 10), "numbers", rows=2)
    text = capsys.readouterr().out
    assert text.count("numbers") == 2 and "long" * 10 + "1" in text and "only showing top 2 rows" in text
