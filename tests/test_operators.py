"""Golden fixtures for the operators, including boundary rows."""

from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidewater.functions.parsing import space_tokens, strict_int, strict_long
from tidewater.operators.counting import count_window_sliding, count_window_tumbling
from tidewater.operators.dedup import drop_copies
from tidewater.operators.lines import BAD_LEVEL, TOO_FEW_FIELDS, parse_sensor_line
from tidewater.operators.ranking import most_frequent
from tidewater.operators.scans import keyed_row_number, keyed_running_sums, running_max_before
from tidewater.operators.sessions import merge_spans
from tidewater.operators.timers import fired_by_final_watermark, set_delete_fire_counts
from tidewater.operators.watermark import lateness_class, with_arrival_watermark, with_two_sided_watermark
from tidewater.operators.windows import assign_sliding, tumbling_start
from tidewater.plans.windows import session_window_gap


def test_space_tokens_follow_java_split(spark):
    lines = ["a  b", " a", "a b  ", "", "  ", "x\ty\r"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["x\ty\r"]]


def test_strict_integers(spark):
    texts = ["12", "+4", "-0", " 1", "1 ", "1.0", "15\r", "x12", "", None, "3000000000", "9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_int("t").alias("i"), strict_long("t").alias("l")).collect()
    assert [r.i for r in rows] == [12, 4, 0, None, None, None, None, None, None, None, None, None]
    assert [r.l for r in rows] == [12, 4, 0, None, None, None, None, None, None, None, 3000000000, None]


def test_sensor_line_parsing(spark):
    lines = ["s1,5,7,x", "s1", "s1,", "s1,5,x", "s1,,9", "s2,6"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq long, line string")
    out = parse_sensor_line(df, "line", 2).orderBy("seq").collect()
    assert (out[0].ok, out[0].sensor_id, out[0].event_s, out[0].vc) == (True, "s1", 5, 7)
    assert [r.reason for r in out[1:3]] == [TOO_FEW_FIELDS, TOO_FEW_FIELDS]
    assert out[3].reason == BAD_LEVEL
    assert out[4].ok is False
    assert (out[5].ok, out[5].vc) == (True, None)


def _seq_rows(spark, values, key="a"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values, 1)], "k string, seq long, v long")


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 2])
def test_count_windows(spark, rows_per_bucket):
    df = _seq_rows(spark, range(1, 10))
    numbered = keyed_row_number(df, ["k"], ["seq"], F.col("seq"), "r", rows_per_bucket)
    sliding = count_window_sliding(numbered, ["k"], "r", "v", 5, 2, "row_no", "items")
    got = sorted((r.row_no, list(r.items)) for r in sliding.collect())
    assert got == [(2, [1, 2]), (4, [1, 2, 3, 4]), (6, [2, 3, 4, 5, 6]), (8, [4, 5, 6, 7, 8])]
    tumbling = count_window_tumbling(numbered, ["k"], "r", "v", 5, "group_no", "items")
    assert [(r.group_no, list(r.items)) for r in tumbling.collect()] == [(1, [1, 2, 3, 4, 5])]


def test_scans_do_not_depend_on_bucketing(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice(["hot", "hot", "hot", "b", "c"]), i, rnd.choice([None, rnd.randint(-5, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    results = []
    for rpb in (1 << 20, 100, 7, 1):
        summed = keyed_running_sums(df, ["k"], ["seq"], F.col("seq"), {"s": "v"}, True, rpb)
        maxed = running_max_before(summed, {"m": F.col("v")}, ["seq"], F.col("seq"), rpb)
        results.append(sorted(tuple(r) for r in maxed.select("seq", "s", "m").collect()))
    assert results[0] == results[1] == results[2] == results[3]
    expect, totals, best = [], {}, None
    for k, seq, v in rows:
        totals[k] = totals.get(k, 0) + (v or 0)
        expect.append((seq, totals[k], best))
        if v is not None:
            best = v if best is None else max(best, v)
    assert results[0] == expect


def test_session_fixtures(spark):
    fixed = spark.createDataFrame([("a", 0), ("a", 5), ("a", 11)], "k string, t long")
    out = merge_spans(fixed, ["k"], F.col("t"), F.col("t") + 5, 5)
    assert sorted((r.session_start, r.session_end, r.row_count) for r in out.collect()) == [(0, 10, 2), (11, 16, 1)]
    dynamic = spark.createDataFrame([("a", 0, 10), ("a", 2, 1), ("a", 8, 1), ("a", 11, 2)], "k string, t long, g long")
    out = merge_spans(dynamic, ["k"], F.col("t"), F.col("t") + F.col("g"), 1)
    assert sorted((r.session_start, r.session_end, r.row_count) for r in out.collect()) == [(0, 10, 3), (11, 13, 1)]


def test_top_n_per_sliding_window(spark):
    rows = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2)]
    df = spark.createDataFrame(rows, "t long, vc int")
    counts = assign_sliding(df, "t", 10, 5, "ws").groupBy("ws", "vc").agg(F.count(F.lit(1)).alias("n"))
    ranked = most_frequent(counts, ["ws"], "vc", "n", 2, "rank")
    got = sorted((r.ws + 10, r.rank, r.vc, r.n) for r in ranked.collect())
    assert got == [(5, 1, 1, 2), (5, 2, 2, 1), (10, 1, 3, 3), (10, 2, 1, 2), (15, 1, 3, 3), (15, 2, 2, 1), (20, 1, 2, 1)]


def test_sliding_window_of_one_row(spark):
    df = spark.createDataFrame([(1,)], "t long")
    assert sorted(r.ws for r in assign_sliding(df, "t", 10, 5, "ws").collect()) == [-5, 0]


def test_two_sided_watermark_late_rows(spark):
    rows = [(1, 0, 10), (2, 1, 10), (3, 0, 6), (4, 0, 7), (5, 1, 5)]
    df = spark.createDataFrame(rows, "pos long, side int, t long").withColumn("ems", F.col("t") * 1000)
    marked = with_two_sided_watermark(df, "side", 0, "ems", ["pos"], F.col("pos"), 3000)
    wm = {r.pos: r.watermark_ms for r in marked.collect()}
    assert wm == {1: None, 2: None, 3: 6999, 4: 6999, 5: 6999}
    late = {r.pos for r in marked.where(F.col("ems") < F.col("watermark_ms")).collect()}
    assert late == {3, 5}


def test_lateness_trace(spark):
    ts = [1, 9, 12, 4, 13, 5, 14, 6, 15, 7, 11]
    df = spark.createDataFrame([(i, t, t * 1000) for i, t in enumerate(ts, 1)], "seq long, t long, ems long")
    marked = with_arrival_watermark(df, "ems", ["seq"], F.col("seq"), 3000)
    end_ms = (tumbling_start("t", 10) + 10) * 1000
    classes = marked.withColumn("cls", lateness_class(F.col("watermark_ms"), end_ms, 2000)).orderBy("seq").collect()
    assert [r.watermark_ms for r in classes] == [None, -2001, 5999, 8999, 8999, 9999, 9999, 10999, 10999, 11999, 11999]
    assert [r.cls for r in classes] == ["on_time"] * 5 + ["refire", "on_time", "refire", "on_time", "late", "on_time"]


def test_event_time_timer_fires_once_per_key(spark):
    rows = [("a", 1), ("a", 2), ("b", 2), ("a", 8), ("a", 9)]
    df = spark.createDataFrame(rows, "k string, t long").withColumn("deadline", F.lit(5000).cast("long"))
    after_8 = fired_by_final_watermark(df.where("t <= 8"), ["k"], "deadline", F.lit(8000 - 3001))
    assert after_8.count() == 0
    after_9 = fired_by_final_watermark(df, ["k"], "deadline", F.lit(9000 - 3001))
    assert sorted(r.k for r in after_9.collect()) == ["a", "b"]


def test_set_delete_fire_counts(spark):
    rows = [
        ("a", 1, "set", 100, 50),     # pending
        ("a", 2, "delete", 100, 60),  # cancelled
        ("a", 3, "set", 100, 70),     # pending again
        ("a", 4, "set", 100, 120),    # pending one fires first, then this set is due at once
        ("b", 5, "set", 10, 20),      # due on arrival
        ("c", 6, "set", 500, 30),     # still pending at the end: fires once
        ("d", 7, "delete", 40, 10),   # delete of a deadline never set
    ]
    df = spark.createDataFrame(rows, "k string, id long, action string, d long, t long")
    got = set_delete_fire_counts(df, ["k"], "d", "action", "t", ["t", "id"])
    assert sorted((r.k, r.fires) for r in got.collect()) == [("a", 2), ("b", 1), ("c", 1)]


def test_fold_in_order_concatenates_in_order(spark):
    from tidewater.operators.callbacks import fold_in_order

    df = spark.createDataFrame([("a", 3, "3"), ("a", 1, "1"), ("a", 2, "2"), ("b", 1, "9")], "k string, o long, v string")
    got = {r.k: r.folded for r in fold_in_order(df, ["k"], "o", "v", lambda acc, x: F.concat(acc, x)).collect()}
    assert got == {"a": "123", "b": "9"}


def test_numbered_sequence_and_pandas_callbacks(spark):
    from tidewater.operators.callbacks import map_batches, process_groups
    from tidewater.sources.generated import numbered

    seq = numbered(spark, 1000, "number", 2)
    values = [r.value for r in seq.orderBy("index").collect()]
    assert values[0] == "number0" and values[-1] == "number999" and len(values) == 1000
    sizes = process_groups(
        seq.withColumn("k", F.col("index") % 3), ["k"],
        lambda pdf: pdf.groupby("k", as_index=False).size().rename(columns={"size": "n"}), "k long, n long"
    )
    assert sorted((r.k, r.n) for r in sizes.collect()) == [(0, 334), (1, 333), (2, 333)]
    upper = map_batches(seq.select("value"), lambda pdf: pdf.assign(value=pdf["value"].str.upper()), "value string")
    assert upper.where(F.col("value") == "NUMBER7").count() == 1


def test_materialized_late_outputs_equal_recomputed(spark):
    import os

    from tidewater.plans import joins

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    readings = spark.read.parquet(f"{base}/readings.parquet")
    pumps = spark.read.parquet(f"{base}/pump_events.parquet")
    a = joins.interval_join_late_outputs(readings, pumps)
    b = joins.interval_join_late_outputs(readings, pumps, materialize=True)
    assert Counter(a.collect()) == Counter(b.collect())


def test_own_accumulators_meet_after_the_shuffle(spark):
    from tidewater.operators.callbacks import accumulate

    # Half of all rows share a key; some have none.
    rows = spark.range(0, 4000, numPartitions=4).select(
        F.expr("case when id % 2 = 0 then 'hot' when id % 7 > 0 then concat('k', id % 300) end").alias("k"), F.col("id").alias("v")
    )

    def add(acc, row):
        acc[0] += 1
        acc[1] = max(acc[1], row.v)
        return acc

    merge = lambda a, b: [a[0] + b[0], max(a[1], b[1])]
    want = {r[0]: (r[1], r[2]) for r in rows.groupBy("k").agg(F.count("v"), F.max("v")).collect()}
    for held in (100_000, 10):
        got = accumulate(rows, ["k"], lambda: [0, -1], add, merge, tuple, "n long, top long", held_keys=held)
        assert {r["k"]: (r["n"], r["top"]) for r in got.collect()} == want
    assert accumulate(rows.limit(0), ["k"], lambda: [0, -1], add, merge, tuple, "n long, top long").count() == 0


def test_ordered_pieces_join_like_one_group(spark):
    from tidewater.plans.windows import _ordered_concat

    rows = spark.range(500).select((F.col("id") % 3).alias("k"), F.col("id").alias("seq"), F.col("id").cast("string").alias("ts")).repartition(5)
    for size in (7, 1000):
        got = {r["k"]: r["text"] for r in _ordered_concat(rows, ["k"], "seq", "ts", "text", size).collect()}
        assert got == {k: "".join(str(i) for i in range(k, 500, 3)) for k in range(3)}


def test_sensor_jobs_take_every_64_bit_event_time(spark):
    from tidewater.plans import sensors

    low, high = -(2**63), 2**63 - 1
    rows = [(i, "a", str(t), i, None) for i, t in enumerate((low, low + 8, high, high - 1, high + 1))]
    readings = spark.createDataFrame(rows, "reading_id long, sensor_id string, ts string, vc int, arrived_at timestamp")
    assert [tuple(r) for r in sensors.latest_levels(sensors.reported_levels(readings)).collect()] == [("a", high, 2)]
    tags = spark.createDataFrame([("a", " Basin "), ("a", "basin")], "sensor_id string, tag string")
    got = sorted(tuple(r) for r in sensors.tag_level_windows(readings, tags).collect())
    assert got == [("basin", low + 8, 1, 1, 1, 1), ("basin", high - 7, 1, 2, 2, 3)]
    pumps = spark.createDataFrame([(1, "a", low + 9, 5), (2, "a", high, 6)], "event_seq long, sensor_id string, t long, v int")
    levels = {r["event_seq"]: (r["level_before"], r["level_after"]) for r in sensors.pump_level_response(pumps, readings).collect()}
    assert levels == {1: (1, None), 2: (3, None)}


def _tasks(df):
    """How many tasks hold rows of the result."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def test_many_short_sessions_are_shared_by_all_tasks(spark):
    df = spark.range(2000).select((F.col("id") % 500).cast("string").alias("k"), (F.col("id") * 100).alias("t"))
    out = merge_spans(df, ["k"], F.col("t"), F.col("t") + 5, 5)
    assert out.count() == 2000 and _tasks(out) == 8


def test_ingest_sessions_are_shared_by_all_tasks(spark):
    arrived = F.timestamp_seconds(F.col("id") * 100).alias("arrived_at")
    out = session_window_gap(spark.range(2000).select((F.col("id") % 500).cast("string").alias("sensor_id"), arrived))
    assert out.count() == 2000 and _tasks(out) == 8


def test_copies_are_dropped_by_all_tasks(spark):
    df = spark.range(2000).select((F.col("id") % 1000).alias("a"), (F.col("id") % 10).cast("string").alias("b"))
    out = drop_copies(df, ["a", "b"])
    assert out.count() == 1000 and _tasks(out) == 8


def test_tasks_that_read_spans_remember_none_of_them(spark):
    df = spark.range(2000).select((F.col("id") % 500).cast("string").alias("k"), (F.col("id") * 100).alias("t"))
    plan = merge_spans(df, ["k"], F.col("t"), F.col("t") + 5, 5)._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange") :]
    assert "Range" in reading and "Aggregate" not in reading
