"""A late-data output for streams.

Spark drops late rows silently. This splitter runs in ``foreachBatch`` and
keeps its own watermark: before micro-batch ``b`` it is the largest event
time of all earlier batches minus the delay minus 1 ms, the same rule a
per-row watermark follows, applied at batch granularity. Each batch is split
by a lateness rule evaluated against that value, so the split is a plain
filter with a literal and scales with the batch. The running maximum is
stored per batch id in a small table, so a replayed batch after a restart
sees the same watermark and writes the same split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Sink = Callable[[DataFrame, int], None]


def _watermark_before(spark, state_dir: str, batch_id: int, delay_ms: int) -> int | None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_dir)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None  # nothing read so far
    row = spark.read.schema("batch_id long, max_event_ms long").parquet(state_dir).where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("max_event_ms")).first()
    return None if row[0] is None else int(row[0]) - delay_ms - 1


def start_late_split(
    stream: DataFrame,
    event_ms: str,
    delay_ms: int,
    is_late: Callable[[Column], Column],
    on_time: Sink,
    late: Sink,
    checkpoint_dir: str,
    state_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route every row of ``stream`` to ``on_time`` or ``late``.

    ``is_late(watermark)`` gets the batch's watermark as a literal Column (or
    a null literal before any data) and returns a boolean Column.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # both outputs and the new maximum read it
        wm = _watermark_before(spark, state_dir, batch_id, delay_ms)
        mark = F.lit(wm).cast("long")
        flagged = batch.withColumn("_tw_late", F.coalesce(is_late(mark), F.lit(False))).withColumn("watermark_ms", mark)
        on_time(flagged.where(~F.col("_tw_late")).drop("_tw_late"), batch_id)
        late(flagged.where(F.col("_tw_late")).drop("_tw_late"), batch_id)
        top = batch.agg(F.max(event_ms)).first()[0]
        before = None if wm is None else wm + delay_ms + 1
        seen = [v for v in (top, before) if v is not None]
        if seen:
            carried = max(seen)
            spark.createDataFrame([(batch_id, int(carried))], "batch_id long, max_event_ms long").write.mode(
                "overwrite"
            ).parquet(f"{state_dir.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def parquet_sink(path: str) -> Sink:
    """A sink writing each batch to ``<path>/batch_id=<id>``, replacing it on replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write
