"""Published window tables that take in late rows afterwards.

A live job publishes each event window once and diverts the rows that come too
late for it. Those rows are kept in a table of their own, each once, and the
corrected window is the published one plus its late rows. Merging rows that the
table already holds therefore changes nothing, so a merge can simply be run
again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_long
from tidewater.functions.time import whole_units
from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, plan_buckets, running_max_before
from tidewater.plans.common import load
from tidewater.plans.sql import EVENT_S
from tidewater.session import keep, scratch_path

SIZE_S = 10
WAIT_S = 5  # 3 s for rows out of order, 2 s of allowed lateness
WINDOW = ["sensor_id", "window_no"]
LATE_ROWS = "seq long, sensor_id string, window_no long, vc int"


def windowed_arrivals(readings: DataFrame, size_s: int = SIZE_S, wait_s: int = WAIT_S, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings with an event time as (seq, sensor_id, window_no, vc, late).

    A row is late if an earlier arrival of any sensor has an event time
    ``wait_s`` or more after the end of the row's window.
    """
    buckets = plan_buckets(readings.select("seq"), F.col("seq"), rows_per_bucket)
    timed = readings.select("seq", "sensor_id", "vc", strict_long("ts").alias("_s")).where("_s is not null")
    seen = running_max_before(timed, {"_seen": "_s"}, ["seq"], F.col("seq"), buckets=buckets)
    # Windows before this one have been closed; compared by number, no time can overflow.
    closed_before = whole_units(F.try_subtract("_seen", F.lit(wait_s)), size_s)
    window_no = whole_units("_s", size_s)
    late = F.coalesce(window_no < closed_before, F.lit(False))
    return seen.select("seq", "sensor_id", window_no.alias("window_no"), "vc", late.alias("late"))


def window_totals(rows: DataFrame) -> DataFrame:
    """Rows and sum of levels per sensor and window: the table that is published."""
    return rows.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("row_count"), F.sum("vc").alias("vc_sum"))


def merge_late_rows(late: DataFrame, late_dir: str) -> None:
    """Add late rows to the table in ``late_dir``, but for those it already holds (same ``seq``).

    Only one merge into a table may run at a time.
    """
    rows = late.select("seq", *WINDOW, "vc")
    rows.limit(0).write.mode("append").parquet(late_dir)  # makes the table on the first merge
    merged = late.sparkSession.read.schema(LATE_ROWS).parquet(late_dir)
    new = rows.dropDuplicates(["seq"]).join(merged.select("seq"), "seq", "left_anti")
    new.write.mode("append").parquet(late_dir)


def corrected_windows(published: DataFrame, late: DataFrame) -> DataFrame:
    """The published table with its late rows merged in, equal to ``window_totals`` over all rows at once."""
    parts = published.unionByName(window_totals(late))
    return parts.groupBy(*WINDOW).agg(F.sum("row_count").alias("row_count"), F.sum("vc_sum").alias("vc_sum"))


def window_corrections(published: DataFrame, late: DataFrame) -> DataFrame:
    """Every window that late rows correct, before and after."""
    changed = window_totals(late).select(*WINDOW, F.col("row_count").alias("late_count"), F.col("vc_sum").alias("_late_sum"))
    both = changed.join(published, WINDOW, "left")
    corrected = F.coalesce(F.col("vc_sum") + F.col("_late_sum"), "vc_sum", "_late_sum")
    return both.select(
        *WINDOW, F.coalesce("row_count", F.lit(0)).alias("published_count"), F.col("vc_sum").alias("published_sum"),
        "late_count", corrected.alias("corrected_sum"),
    )


def late_window_corrections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the windows, keep the late rows apart, merge them, and report what changed."""
    (readings,) = load(spark, base_dir, "readings")
    arrivals = keep(windowed_arrivals(readings), "arrivals", "late")
    published = keep(window_totals(arrivals.where("not late")), "windows")
    late_dir = scratch_path(spark, "late-rows")
    merge_late_rows(arrivals.where("late"), late_dir)
    return window_corrections(published, spark.read.schema(LATE_ROWS).parquet(late_dir))


WINDOW_CORRECTIONS_SQL = f"""
WITH timed AS (SELECT seq, sensor_id, vc, {EVENT_S} AS s FROM readings WHERE {EVENT_S} IS NOT NULL),
seen AS (SELECT *, floor(s / 10)::BIGINT AS window_no, max(s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM timed),
marked AS (SELECT *, coalesce(top >= window_no * 10 + 15, false) AS late FROM seen)
SELECT sensor_id, window_no, count(*) FILTER (NOT late) AS published_count, sum(vc) FILTER (NOT late) AS published_sum,
  count(*) FILTER (late) AS late_count, sum(vc) AS corrected_sum
FROM marked GROUP BY ALL HAVING late_count > 0"""
