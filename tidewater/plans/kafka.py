"""Kafka records: reading values, landing typed readings, auditing replays.

Records arrive as (topic, partition, offset) plus key and value bytes. A
consumer restart can re-read runs of records; rows with the same position
are copies, so the position is the record's identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import comma_fields, decode_utf8, field, is_valid_utf8, strict_int, strict_long
from tidewater.functions.time import representable_seconds
from tidewater.operators.dedup import drop_copies
from tidewater.operators.lines import BAD_EVENT_TIME, BAD_LEVEL, NOT_UTF8, TOO_FEW_FIELDS, valid
from tidewater.plans import sql
from tidewater.plans.common import load

POSITION = ["topic", "partition", "offset"]


def kafka_values(records: DataFrame) -> DataFrame:
    """Every record as read, replays included, with its value as text; keys are ignored.

    Bytes that are not valid UTF-8 decode with replacement characters, as a
    Java string decoder does; null values stay null.
    """
    return records.select("topic", "partition", "offset", F.make_valid_utf8(decode_utf8("value")).alias("value"))


def parse_sensor_records(records: DataFrame) -> DataFrame:
    """Records with ``id,ts,vc`` values parsed, each with ``ok`` and a ``reason``.

    A value is valid when it is UTF-8 with at least three fields, field 2 a
    64-bit and field 3 a 32-bit plain integer; extra fields are ignored.
    """
    staged = records.select(*POSITION, "value", decode_utf8("value").alias("_tw_text"))
    staged = staged.withColumn("_tw_fields", comma_fields("_tw_text"))
    f = F.col("_tw_fields")
    typed = staged.withColumns(
        {
            "_tw_utf8": F.col("_tw_text").isNotNull() & F.is_valid_utf8("_tw_text"),
            "_tw_n": F.size(f),
            "event_s": representable_seconds(strict_long(field(f, 1))),
            "vc": strict_int(field(f, 2)),
        }
    )
    reason = (
        F.when(~F.col("_tw_utf8"), F.lit(NOT_UTF8))
        .when(F.col("_tw_n") < F.lit(3), F.lit(TOO_FEW_FIELDS))
        .when(F.col("event_s").isNull(), F.lit(BAD_EVENT_TIME))
        .when(F.col("vc").isNull(), F.lit(BAD_LEVEL))
    )
    return typed.select(
        *POSITION,
        "value",
        reason.alias("reason"),
        field(f, 0).alias("sensor_id"),
        "event_s",
        "vc",
    ).withColumn("ok", F.col("reason").isNull())


def valid_sensor_records(records: DataFrame) -> DataFrame:
    """Distinct records (by position) whose values parse, as typed readings."""
    parsed = parse_sensor_records(drop_copies(records, POSITION))
    return valid(parsed).select(*POSITION, "sensor_id", "event_s", "vc")


def kafka_sensor_ingest(records: DataFrame) -> DataFrame:
    """Typed readings from both topics: replays dropped, bad values left out."""
    return valid_sensor_records(records).select(
        *POSITION, "sensor_id", F.timestamp_seconds("event_s").alias("event_time"), "vc"
    )


def kafka_sensor_quarantine(records: DataFrame) -> DataFrame:
    """Distinct records whose values do not parse, with the raw value and reason."""
    parsed = parse_sensor_records(drop_copies(records, POSITION))
    return parsed.where(~F.col("ok")).select(*POSITION, "value", "reason")


def kafka_replay_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: rows read, distinct offsets, replays and gaps.

    Offsets are first folded per (topic, partition, offset), so the second
    aggregation sees one row per offset and needs no distinct-count state.
    """
    per_offset = records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_reads"))
    audit = per_offset.groupBy("topic", "partition").agg(
        F.sum("_reads").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return audit.select(
        "topic",
        "partition",
        F.col("row_count").cast("long").alias("row_count"),
        "distinct_offsets",
        (F.col("row_count") - F.col("distinct_offsets")).cast("long").alias("replayed"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("distinct_offsets")).alias("missing"),
    )


def kafka_value_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = load(spark, base_dir, "kafka_records")
    return kafka_values(records)


def kafka_sensor_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = load(spark, base_dir, "kafka_records")
    return kafka_sensor_ingest(records)


def kafka_sensor_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = load(spark, base_dir, "kafka_records")
    return kafka_sensor_quarantine(records)


def kafka_replay_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = load(spark, base_dir, "kafka_records")
    return kafka_replay_audit(records)


# Values that are valid UTF-8 (or null); others decode with replacement characters.
KAFKA_VALID_VALUES_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value FROM kafka_records
WHERE value IS NULL OR try(decode(value)) IS NOT NULL"""

KAFKA_SENSOR_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM kafka_records),
p AS (SELECT topic, "partition", "offset", {sql.comma_fields('try(decode(value))')} AS f FROM d
      WHERE try(decode(value)) IS NOT NULL)
SELECT topic, "partition", "offset", f[1] AS sensor_id, to_timestamp({sql.int64('f[2]')}) AS event_time,
       {sql.int32('f[3]')} AS vc
FROM p WHERE len(f) >= 3 AND {sql.int64('f[2]')} IS NOT NULL AND {sql.int32('f[3]')} IS NOT NULL"""

KAFKA_SENSOR_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM kafka_records),
p AS (SELECT *, try(decode(value)) AS txt, {sql.comma_fields('try(decode(value))')} AS f FROM d)
SELECT topic, "partition", "offset", value, CASE
    WHEN txt IS NULL THEN 'value is null or not UTF-8'
    WHEN len(f) < 3 THEN 'too few fields'
    WHEN {sql.int64('f[2]')} IS NULL THEN 'event time is not a 64-bit integer'
    ELSE 'level is not a 32-bit integer' END AS reason
FROM p WHERE txt IS NULL OR len(f) < 3 OR {sql.int64('f[2]')} IS NULL OR {sql.int32('f[3]')} IS NULL"""

KAFKA_REPLAY_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS row_count, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS replayed, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM kafka_records GROUP BY topic, "partition\""""
