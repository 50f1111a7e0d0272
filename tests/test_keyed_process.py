"""Callbacks with keyed state, on made-up rows."""

import pandas as pd
from pyspark.sql import functions as F

from tests.streams import land_in_chunks
from tidewater.sources.text import stream_landed_table
from tidewater.streaming.carried import CarriedTable
from tidewater.streaming.keyed_process import process_in_order, start_keyed_process

STATE = "k string, last long, n long"
OUTPUT = "k string, seq long, rise long, piece int"


def rises(key, state, rows):
    """Rows above the one before, and the size of the piece that held them; forgets key ``gone``."""
    before = pd.concat([pd.Series([state["last"] if state else None], dtype="object"), rows["v"]])[:-1].to_numpy()
    rise = [None if b is None else int(v) - int(b) for v, b in zip(rows["v"], before, strict=True)]
    out = pd.DataFrame({"k": key[0], "seq": rows["seq"], "rise": pd.Series(rise, dtype="object"), "piece": len(rows)})
    new = {"last": int(rows["v"].iloc[-1]), "n": (state["n"] if state else 0) + len(rows)}
    return (None if key[0] == "gone" else new), out[[r is not None and r > 0 for r in rise]]


def expected(rows):
    last, found = {}, set()
    for seq, k, v in sorted(rows):
        if k in last and v > last[k]:
            found.add((k, seq, v - last[k]))
        last[k] = v
    return found


def test_a_frequent_key_comes_in_pieces(spark):
    big = 1 << 60  # not exact as a float
    rows = [(i, "hot" if i % 10 else f"k{i % 70}", big + i * 7919 % 1000) for i in range(30_000)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(5, "v")
    done = process_in_order(df, spark.createDataFrame([("idle", 3, 4)], STATE), ["k"], ["seq"], rises, OUTPUT).cache()
    found = done.where("row is not null").select("row.*")
    assert {(r.k, r.seq, r.rise) for r in found.collect()} == expected(rows)
    assert found.agg(F.max("piece")).first()[0] <= 10_000
    states = {r.k: (r.last, r.n) for r in done.where("state is not null").select("state.*").collect()}
    assert states["idle"] == (3, 4) and states["hot"] == (big + 29_999 * 7919 % 1000, 27_000) and len(states) == 9


def test_state_lasts_over_a_restart(spark, tmp_path):
    rows = [(i, ["a", "b", "gone"][i % 3], i * 37 % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    folder, states = land_in_chunks(df.where("seq < 30"), ["seq"], 2), CarriedTable(str(tmp_path / "states"), STATE)
    for part in range(2):
        if part:
            land_in_chunks(df.where("seq >= 30"), ["seq"], 2, folder, start=2)
        stream = stream_landed_table(spark, folder, df.schema, 1)
        query = start_keyed_process(stream, ["k"], ["seq"], rises, states, OUTPUT, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    got = {(r.k, r.seq, r.rise) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert {g for g in got if g[0] != "gone"} == {e for e in expected(rows) if e[0] != "gone"}
    assert {r.k: r.n for r in states.before(spark, 10**9).collect()} == {"a": 20, "b": 20}
