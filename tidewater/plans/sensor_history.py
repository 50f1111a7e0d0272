"""What the history of a sensor's levels tells: hourly averages, outliers, forecasts, and gaps between sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import is_valid_utf8
from tidewater.functions.time import whole_units
from tidewater.operators.dedup import keep_first_arrival
from tidewater.operators.quantiles import exact_quantiles, time_quantile
from tidewater.plans.common import load, sensor_feed
from tidewater.plans.sensors import line_levels, reported_levels
from tidewater.plans.sql import EVENT_S, comma_fields, int32, int64
from tidewater.session import keep

HOUR_S = 3600
FORECAST_SPANS_S = (900, 3600, 24 * 3600, 30 * 24 * 3600)


def levels_by_second(readings: DataFrame) -> DataFrame:
    """One level per sensor and second of event time, the largest reported: sensor_id, event_s, vc."""
    return reported_levels(readings).groupBy("sensor_id", "event_s").agg(F.max("vc").alias("vc"))


def hourly_level_averages(readings: DataFrame) -> DataFrame:
    """Per sensor and hour, the average level weighted by how long each level held.

    A level holds until the sensor's next one. An hour starts with the level
    that the sensor's hours before it ended with; where there is none, only the
    time from the first reading on counts (``known_s``). Hours without a reading
    give no row.
    """
    at = F.pmod("event_s", F.lit(HOUR_S)).alias("_at")
    levels = levels_by_second(readings).select("sensor_id", whole_units("event_s", HOUR_S).alias("hour_no"), at, "vc")
    # At most one row per second, so no sensor's hour is too large for one task.
    in_hour = Window.partitionBy("sensor_id", "hour_no").orderBy("_at")
    held = F.lead("_at", 1, HOUR_S).over(in_hour) - F.col("_at")
    hours = levels.withColumn("_held", held).groupBy("sensor_id", "hour_no").agg(
        F.sum(F.col("vc").cast("long") * F.col("_held")).alias("_area"), F.min("_at").alias("_first"), F.max_by("vc", "_at").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("sensor_id").orderBy("hour_no"))
    known = hours.withColumn("_before", before.cast("long")).withColumn(
        "known_s", F.when(F.col("_before").isNull(), F.lit(HOUR_S) - F.col("_first")).otherwise(F.lit(HOUR_S)).cast("long")
    )
    area = F.col("_area") + F.coalesce(F.col("_before") * F.col("_first"), F.lit(0))
    return known.select("sensor_id", "hour_no", "known_s", (area / F.col("known_s")).alias("avg_vc"))


def sensor_level_outliers(readings: DataFrame, spread: int = 3) -> DataFrame:
    """Readings more than ``spread`` interquartile ranges outside their sensor's quartiles.

    A record delivered again counts once, as it first arrived. Each different
    level of a sensor is judged once; only the outlying ones meet the readings again.
    """
    once = keep_first_arrival(readings.select("reading_id", "seq", "sensor_id", "vc"), ["reading_id"], "seq").where("vc is not null")
    quartiles = exact_quantiles(once, ["sensor_id"], "vc", {"q1": (1, 4), "q3": (3, 4)})
    reach = (F.col("q3").cast("long") - F.col("q1")) * F.lit(spread)
    outside = (F.col("vc") < F.col("q1") - reach) | (F.col("vc") > F.col("q3") + reach)
    levels = once.select("sensor_id", "vc").distinct().join(quartiles, "sensor_id").where(outside)
    return once.join(levels, ["sensor_id", "vc"]).select("seq", "sensor_id", "vc", "q1", "q3")


def usual_levels(past: DataFrame, since: int | None) -> DataFrame:
    """Per sensor, the median level after ``since`` (None: of all time), or its last level where there is none."""
    recent = past if since is None else past.where(F.col("event_s") > F.lit(since))
    last = past.groupBy("sensor_id").agg(F.max_by("vc", "event_s").alias("last_vc"))
    median = exact_quantiles(recent, ["sensor_id"], "vc", {"_usual": (1, 2)})
    usual = F.coalesce("_usual", "last_vc").cast("double").alias("forecast")
    return last.join(median, "sensor_id", "left").select("sensor_id", "last_vc", usual)


def start_of(span: int | None, end: int) -> int | None:
    """``span`` seconds before ``end``, or None for a span without a start."""
    return None if span is None else max(end - span, -(1 << 63))


def best_span(levels: DataFrame, cut: int, spans_s: tuple[int, ...]) -> int | None:
    """The span whose median would have forecast the last quarter of the levels up to ``cut`` best; None is all time."""
    past = levels.where(F.col("event_s") <= F.lit(cut))
    earlier = time_quantile(past, "event_s", (3, 4))
    known, tried = past.where(F.col("event_s") <= F.lit(earlier)), past.where(F.col("event_s") > F.lit(earlier))
    errors = []
    for span in (None, *spans_s):
        missed = tried.join(usual_levels(known, start_of(span, earlier)), "sensor_id").select(F.abs(F.col("forecast") - F.col("vc")).alias("e"))
        errors.append((missed.agg(F.percentile_approx("e", [0.5, 0.75])).first()[0] or [float("inf")], span))
    # Ties, and a past too short to tell, go to the longest history.
    return min(errors, key=lambda e: e[0])[1]


def sensor_level_forecast(readings: DataFrame, spans_s: tuple[int, ...] = FORECAST_SPANS_S) -> DataFrame:
    """Each sensor's level forecast from the first three quarters of all levels, beside the later levels.

    Levels scatter around a slowly moving middle, so the forecast is a median
    of the sensor's past. How far back it looks is chosen on the past alone.
    """
    levels = keep(levels_by_second(readings), "levels")
    cut = time_quantile(levels, "event_s", (3, 4))
    if cut is None:
        return levels.select("sensor_id", "event_s", "vc", F.col("vc").alias("last_vc"), F.col("vc").cast("double").alias("forecast"))
    since = start_of(best_span(levels, cut, spans_s), cut)
    learned = usual_levels(levels.where(F.col("event_s") <= F.lit(cut)), since)
    later = levels.where(F.col("event_s") > F.lit(cut))
    return later.join(learned, "sensor_id").select("sensor_id", "event_s", "vc", "last_vc", "forecast")


def source_reconciliation(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per sensor, the measurements that a source lacks or that two sources report differently.

    A measurement is a sensor and a second of event time. A source that reports
    it several times counts with its largest level.
    """
    values = records.where(is_valid_utf8("value")).select(F.col("value").cast("string").alias("value"))
    sources = {"readings": reported_levels(readings), "lines": line_levels(sensor_feed(lines), "line"), "kafka": line_levels(values, "value")}
    tagged = [df.where("sensor_id is not null").withColumn("_source", F.lit(name)) for name, df in sources.items()]
    level = {name: F.max(F.when(F.col("_source") == F.lit(name), F.col("vc"))).alias(f"_{name}") for name in sources}
    measured = reduce(DataFrame.unionByName, tagged).groupBy("sensor_id", "event_s").agg(*level.values())
    reported = [F.col(f"_{name}") for name in sources]
    return measured.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        *[F.count_if(F.col(f"_{name}").isNull()).alias(f"missing_{name}") for name in sources],
        F.count_if(F.least(*reported) != F.greatest(*reported)).alias("conflicting"),
    )


def hourly_level_averages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_level_averages(*load(spark, base_dir, "readings"))


def sensor_level_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_level_outliers(*load(spark, base_dir, "readings"))


def sensor_level_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_level_forecast(*load(spark, base_dir, "readings"))


def source_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_reconciliation(*load(spark, base_dir, "readings", "socket_lines", "kafka_records"))


_LEVELS = f"SELECT sensor_id, {EVENT_S} AS s, max(vc) AS vc FROM readings WHERE vc IS NOT NULL AND {EVENT_S} IS NOT NULL GROUP BY ALL"

# Looks up the level of every single second.
HOURLY_AVERAGES_SQL = f"""
WITH levels AS ({_LEVELS}),
seconds AS (
  SELECT sensor_id, hour_no, hour_no * 3600 + i AS s
  FROM (SELECT DISTINCT sensor_id, floor(s / 3600)::BIGINT AS hour_no FROM levels), range(3600) r(i))
SELECT q.sensor_id, hour_no, count(*) AS known_s, avg(vc) AS avg_vc
FROM seconds q ASOF JOIN levels l ON q.sensor_id = l.sensor_id AND q.s >= l.s GROUP BY ALL"""

LEVEL_OUTLIERS_SQL = """
WITH once AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY seq) = 1),
quartiles AS (SELECT sensor_id, quantile_disc(vc, 0.25) AS q1, quantile_disc(vc, 0.75) AS q3 FROM once WHERE vc IS NOT NULL GROUP BY ALL)
SELECT seq, sensor_id, vc, q1, q3 FROM once JOIN quartiles USING (sensor_id)
WHERE vc < q1 - 3 * (q3::BIGINT - q1) OR vc > q3 + 3 * (q3::BIGINT - q1)"""

# DuckDB can't tell valid UTF-8 from a column's bytes without an error, hence TRY.
SOURCE_RECONCILIATION_SQL = f"""
WITH texts AS (
  SELECT 'l' AS source, {comma_fields("line")} AS f FROM socket_lines WHERE feed = 'sensor'
  UNION ALL SELECT 'k', {comma_fields("TRY(decode(value))")} FROM kafka_records),
items AS (
  SELECT 'r' AS source, sensor_id, {EVENT_S} AS s, vc FROM readings
  UNION ALL SELECT source, f[1], {int64("f[2]")}, {int32("f[3]")} FROM texts),
levels AS (SELECT source, sensor_id, s, max(vc) AS vc FROM items WHERE s IS NOT NULL AND vc IS NOT NULL GROUP BY ALL),
measured AS (SELECT sensor_id, s, list(source) AS sources, count(DISTINCT vc) AS n FROM levels GROUP BY ALL)
SELECT sensor_id, count(*) AS measurements, count(*) FILTER (NOT list_contains(sources, 'r')) AS missing_readings,
  count(*) FILTER (NOT list_contains(sources, 'l')) AS missing_lines, count(*) FILTER (NOT list_contains(sources, 'k')) AS missing_kafka,
  count(*) FILTER (n > 1) AS conflicting FROM measured GROUP BY sensor_id"""
