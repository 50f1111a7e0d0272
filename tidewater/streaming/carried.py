"""Streaming jobs that carry tables from one micro-batch to the next.

Spark moves its watermark once per micro-batch and drops late rows without a
word. These jobs keep what they know between micro-batches in small tables of
their own: the largest event times so far, open windows, rows that may still
find a partner. Every row then meets exactly the watermark that a row-by-row
engine would show it, and late rows get their own output. Each micro-batch
reads the version that the one before it left and writes its own, so one that
is repeated after a restart gives the same results again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import interval_join
from tidewater.operators.sessions import merge_spans
from tidewater.operators.watermark import LATE, ON_TIME, REFIRE, lateness_class, with_arrival_watermark, with_two_sided_watermark
from tidewater.functions.time import in_calendar, ms_between, window_start
from tidewater.plans.common import timed_readings
from tidewater.plans.sensors import latest_levels
from tidewater.streaming.late_split import parquet_sink

US = 1_000_000


class CarriedTable:
    """A table with one version per micro-batch."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path.rstrip("/"), schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The version that the micro-batches before this one left; empty at first."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
        known = [int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")]
        last = max((i for i in known if i < batch_id), default=None)
        if last is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={last}")

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write this micro-batch's version and read it back."""
        parquet_sink(self.path)(df, batch_id)
        return df.sparkSession.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")


def _start(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            if not held.isEmpty():
                step(held, batch_id)
        finally:
            held.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _sum(*parts: Column) -> Column:
    """Sum of the parts that are not null; null if all are."""
    return F.when(F.coalesce(*parts).isNotNull(), sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0))))


class _Clock:
    """The largest event time of all earlier micro-batches, and the watermark that each row meets."""

    def __init__(self, state_dir: str, delay_ms: int):
        self.table, self.delay_ms = CarriedTable(f"{state_dir}/clock", "max_ms long"), delay_ms

    def mark(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """Rows with their exact ``watermark_ms``, and the watermark after the last of them."""
        before = self.table.before(rows.sparkSession, batch_id).agg(F.max("max_ms")).first()[0]
        carried = F.lit(before).cast("long")
        after = self.table.save(rows.agg(F.greatest(F.max("event_ms"), carried).alias("max_ms")), batch_id).first()[0]
        marked = with_arrival_watermark(rows, "event_ms", ["seq"], F.col("seq"), self.delay_ms)
        marked = marked.withColumn("watermark_ms", F.greatest("watermark_ms", carried - F.lit(self.delay_ms + 1)))
        return marked, None if after is None else after - self.delay_ms - 1


def start_lateness_audit(readings: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str, delay_ms: int = 3000,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write every timed reading with the watermark it met, late ones included."""
    clock, out = _Clock(state_dir, delay_ms), parquet_sink(out_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        marked, _ = clock.mark(timed_readings(batch, as_instant=False), batch_id)
        behind = ms_between(F.col("watermark_ms"), F.col("event_ms")).alias("behind_ms")
        out(marked.select("seq", "sensor_id", "event_ms", "watermark_ms", behind), batch_id)

    return _start(readings, step, checkpoint_dir, trigger)


def start_allowed_lateness(readings: DataFrame, out_dir: str, late_dir: str, state_dir: str, checkpoint_dir: str, delay_ms: int = 3000,
                           allowed_ms: int = 2000, size_s: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Event windows per sensor that fire again, whole, for each straggler.

    Firing 0 is written when the watermark closes a window, firings 1, 2 ...
    when a row arrives within the allowed lateness. A window's totals are
    forgotten when that has passed; later rows go to ``late_dir``. On-time rows
    are summed before they meet, so only a window's stragglers are put in order.
    """
    clock, out, late = _Clock(state_dir, delay_ms), parquet_sink(out_dir), parquet_sink(late_dir)
    windows = CarriedTable(f"{state_dir}/windows", "sensor_id string, ws long, fired boolean, n long, vc long, again long, again_vc long")

    def step(batch: DataFrame, batch_id: int) -> None:
        marked, watermark = clock.mark(timed_readings(batch, as_instant=False), batch_id)
        end_ms = (F.col("ws") + F.lit(size_s)) * F.lit(1000)
        rows = marked.where(in_calendar("event_s", size_s)).withColumn("ws", window_start("event_s", size_s))
        rows = rows.withColumn("_class", lateness_class(F.col("watermark_ms"), end_ms, allowed_ms)).persist()
        late(rows.where(F.col("_class") == LATE).select("seq", "sensor_id", "event_s", "ws", "watermark_ms"), batch_id)

        key = ["sensor_id", "ws"]
        of = lambda name, value: F.sum(F.when(F.col("_class") == name, value)).alias("_")
        new = rows.where(F.col("_class") != LATE).groupBy(*key).agg(
            F.lit(False).alias("fired"), of(ON_TIME, F.lit(1)).alias("n"), of(ON_TIME, F.col("vc")).alias("vc"),
            of(REFIRE, F.lit(1)).alias("again"), of(REFIRE, F.col("vc")).alias("again_vc"),
        )
        old = windows.before(batch.sparkSession, batch_id)
        totals = [F.sum(c).alias(c) for c in ("n", "vc", "again", "again_vc")]
        both = old.unionByName(new).groupBy(*key).agg(F.max("fired").alias("fired"), *totals)
        closed = F.lit(watermark).cast("long") >= end_ms - F.lit(1)
        first = both.where(~F.col("fired") & (F.col("n") > 0) & closed).select(*key, F.lit(0).alias("firing"), F.col("n").alias("row_count"), F.col("vc").alias("vc_sum"))

        # All on-time rows of a window came before its first straggler.
        upto = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stragglers = rows.where(F.col("_class") == REFIRE).select(*key, F.count("seq").over(upto).alias("_k"), F.sum("vc").over(upto).alias("_vc"))
        base = both.select(*key, "n", "vc").join(old.select(*key, F.col("again").alias("_again"), F.col("again_vc").alias("_again_vc")), key, "left")
        number = F.coalesce("_again", F.lit(0)) + F.col("_k")
        again = stragglers.join(base, key).select(
            *key, number.cast("int").alias("firing"), (F.coalesce("n", F.lit(0)) + number).alias("row_count"),
            _sum(F.col("vc"), F.col("_again_vc"), F.col("_vc")).alias("vc_sum"),
        )
        fired = first.unionByName(again)
        out(fired.select("sensor_id", F.timestamp_seconds("ws").alias("window_start"), "firing", "row_count", "vc_sum"), batch_id)
        kept = both.where(~F.coalesce(F.lit(watermark).cast("long") >= end_ms - F.lit(1) + F.lit(allowed_ms), F.lit(False)))
        windows.save(kept.withColumn("fired", F.col("fired") | F.coalesce(closed, F.lit(False))), batch_id)
        rows.unpersist()

    return _start(readings, step, checkpoint_dir, trigger)


def start_interval_join(rows: DataFrame, joined_dir: str, left_late_dir: str, right_late_dir: str, state_dir: str, checkpoint_dir: str,
                        bound_s: int = 3, delay_ms: int = 3000, trigger: dict | None = None) -> StreamingQuery:
    """Join two inputs of one stream within ``bound_s`` seconds; late rows of each side get their own output.

    ``rows`` comes from ``plans.joins.interleaved``: side 0 or 1, id,
    sensor_id, t_s, event_ms and arrived_at. A row is late if its event time is
    below the smaller of both inputs' watermarks. Rows are kept for as long as
    a row that isn't late can still join them.
    """
    clocks = CarriedTable(f"{state_dir}/clocks", "side int, max_ms long")
    waiting = CarriedTable(f"{state_dir}/waiting", "side int, id long, sensor_id string, t_s long")
    sinks = [parquet_sink(left_late_dir), parquet_sink(right_late_dir)]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = clocks.before(spark, batch_id)
        latest = before.unionByName(batch.select("side", F.col("event_ms").alias("max_ms"))).groupBy("side").agg(F.max("max_ms").alias("max_ms"))
        after = {r["side"]: r["max_ms"] for r in clocks.save(latest, batch_id).collect()}
        # What earlier micro-batches saw stands before the first row.
        start = batch.agg(F.min("arrived_at")).first()[0]
        seen = before.select("side", F.lit(None).cast("long").alias("id"), F.col("max_ms").alias("event_ms"), F.lit(start).alias("arrived_at"))
        log = batch.withColumn("side", F.col("side").cast("int")).unionByName(seen, allowMissingColumns=True)
        order = [F.col("id").isNotNull().alias("_new"), "arrived_at", "side", "id"]
        marked = with_two_sided_watermark(log, "side", 0, "event_ms", order, F.unix_micros("arrived_at"), delay_ms).where("id is not null")
        marked = marked.withColumn("_late", F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))).persist()
        for side, sink in enumerate(sinks):
            sink(marked.where(F.col("_late") & (F.col("side") == side)).select("id", "sensor_id", "t_s", "watermark_ms"), batch_id)

        new = marked.where(~F.col("_late")).select("side", "id", "sensor_id", "t_s")
        old = waiting.before(spark, batch_id)
        left = lambda df: df.where("side = 0").select(F.col("id").alias("seq"), "sensor_id", F.col("t_s").alias("left_s"))
        right = lambda df: df.where("side = 1").select(F.col("id").alias("event_seq"), "sensor_id", F.col("t_s").alias("right_s"))
        pairs = [interval_join(left(a), right(b), "sensor_id", "left_s", "right_s", -bound_s, bound_s) for a, b in ((new, old.unionByName(new)), (old, new))]
        parquet_sink(joined_dir)(pairs[0].unionByName(pairs[1]).select("sensor_id", "seq", "event_seq"), batch_id)
        kept = old.unionByName(new)
        if len(after) == 2:
            kept = kept.where(F.col("t_s") * 1000 >= min(after.values()) - delay_ms - 1 - bound_s * 1000)
        waiting.save(kept, batch_id)
        marked.unpersist()

    return _start(rows, step, checkpoint_dir, trigger)


def start_dynamic_sessions(readings: DataFrame, out_dir: str, late_dir: str, state_dir: str, checkpoint_dir: str, delay_s: int = 5,
                           trigger: dict | None = None) -> StreamingQuery:
    """Ingest-time sessions in which each reading sets its own gap (``vc`` in seconds).

    Open sessions merge when a row bridges them. A session is written once
    rows that came ``delay_s`` later than others can't reach it any more; rows
    later than that go to ``late_dir``.
    """
    out, late = parquet_sink(out_dir), parquet_sink(late_dir)
    clock = CarriedTable(f"{state_dir}/clock", "max_us long")
    sessions = CarriedTable(f"{state_dir}/sessions", "sensor_id string, session_start long, session_end long, row_count long")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = clock.before(spark, batch_id).agg(F.max("max_us")).first()[0]
        start = F.unix_micros("arrived_at")
        after = clock.save(batch.agg(F.greatest(F.max(start), F.lit(before).cast("long")).alias("max_us")), batch_id).first()[0]
        too_late = F.coalesce(start < F.lit(before).cast("long") - F.lit(delay_s * US), F.lit(False))
        usable = batch.where("vc > 0")
        late(usable.where(too_late), batch_id)
        new = usable.where(~too_late).select(
            "sensor_id", start.alias("session_start"), (start + F.col("vc").cast("long") * F.lit(US)).alias("session_end"), F.lit(1).cast("long").alias("row_count")
        )
        spans = sessions.before(spark, batch_id).unionByName(new)
        merged = merge_spans(spans, ["sensor_id"], F.col("session_start"), F.col("session_end"), US, rows="row_count").persist()
        done = F.col("session_end") < F.lit(after - delay_s * US)
        out(merged.where(done).select(
            "sensor_id", F.timestamp_micros("session_start").alias("session_start"), F.timestamp_micros("session_end").alias("session_end"), "row_count"
        ), batch_id)
        sessions.save(merged.where(~done), batch_id)
        merged.unpersist()

    return _start(readings, step, checkpoint_dir, trigger)


def start_latest_levels(levels: DataFrame, table: CarriedTable, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per sensor with its latest level; older items never replace it.

    ``levels`` has sensor_id, event_s and vc, as ``plans.sensors.reported_levels``
    and ``line_levels`` return them.
    """
    return _start(levels, lambda batch, i: table.save(latest_levels(table.before(batch.sparkSession, i), batch), i) and None, checkpoint_dir, trigger)
