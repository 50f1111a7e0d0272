"""Jobs over the raw text feeds: parsing, routing, partitioning and forwarding.

Lines arrive on four feeds: ``sensor`` (``id,ts[,vc]``), ``sender``
(``id,name``), ``number`` (one integer) and ``words`` (free text). Each job
parses with the shared rules of ``operators.lines`` and keeps rejected lines
available for quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import comma_fields, field, is_valid_utf8, decode_utf8
from tidewater.functions.time import format_utc
from tidewater.operators.lines import (
    NOT_AN_INTEGER,
    TOO_FEW_FIELDS,
    parse_number_line,
    parse_pair_line,
    parse_sensor_line,
    quarantine,
    valid,
)
from tidewater.operators.routing import first_match_route, partition_by_value
from tidewater.plans import sql
from tidewater.plans.common import load, sensor_feed
from tidewater.sinks.kafka import seq_header

SENSOR, SENDER, NUMBER, WORDS = "sensor", "sender", "number", "words"


def feed(lines: DataFrame, name: str) -> DataFrame:
    return lines.where(F.col("feed") == F.lit(name))


# Sensor feed -----------------------------------------------------------------


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Valid sensor lines as typed readings (``vc`` null when absent)."""
    parsed = valid(parse_sensor_line(sensor_feed(lines)))
    return parsed.select("seq", "sensor_id", F.timestamp_seconds("event_s").alias("event_time"), "vc")


def sensor_line_quarantine(lines: DataFrame) -> DataFrame:
    """Sensor lines that do not parse, with seq, line and reason."""
    return quarantine(parse_sensor_line(sensor_feed(lines)), ["seq", "line"])


def short_sensor_line_quarantine(lines: DataFrame) -> DataFrame:
    """Sensor lines without a second field, which keyed records and table rows leave out."""
    return quarantine(parse_pair_line(sensor_feed(lines)), ["seq", "line"])


def socket_feed_router(lines: DataFrame) -> DataFrame:
    """Every line parsed by its own feed's format, with an ``ok`` flag.

    Sensor lines give ``sensor_id``, ``event_s`` and ``vc``; sender lines
    ``sensor_id`` and ``name``; number lines ``n`` (64-bit); word lines are
    always ok and fill nothing. Fields of other feeds, and all fields of a
    line that is not ok, are null.
    """
    return _routed(lines).drop("line", "reason")


def feed_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines of any feed that its format rejects, with seq, feed, line and reason."""
    return _routed(lines).where(~F.col("ok")).select("seq", "feed", "line", "reason")


def _routed(lines: DataFrame) -> DataFrame:
    f = F.col("feed")
    sensor = parse_sensor_line(lines, "line", 2, as_instant=False).withColumn("_tw_fields", comma_fields("line"))
    fields = F.col("_tw_fields")
    n_fields = F.size(fields)
    number = F.when(F.col("line").rlike(r"^[+-]?[0-9]+\z"), F.col("line").try_cast("bigint"))
    ok = (
        F.when(f == F.lit(SENSOR), F.col("ok"))
        .when(f == F.lit(SENDER), n_fields >= F.lit(2))
        .when(f == F.lit(NUMBER), number.isNotNull())
        .when(f == F.lit(WORDS), F.lit(True))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(f == F.lit(SENSOR), F.col("reason"))
        .when(f == F.lit(SENDER), F.lit(TOO_FEW_FIELDS))
        .when(f == F.lit(NUMBER), F.lit(NOT_AN_INTEGER))
        .otherwise(F.lit("unknown feed"))
    )
    routed = sensor.withColumns({"ok": F.coalesce(ok, F.lit(False)), "reason": reason})
    good = F.col("ok")
    return routed.select(
        "seq",
        "feed",
        "ok",
        F.when(good & (f == F.lit(SENSOR)), F.col("sensor_id"))
        .when(good & (f == F.lit(SENDER)), field(fields, 0))
        .alias("sensor_id"),
        F.when(good & (f == F.lit(SENSOR)), F.col("event_s")).alias("event_s"),
        F.when(good & (f == F.lit(SENSOR)), F.col("vc")).alias("vc"),
        F.when(good & (f == F.lit(SENDER)), field(fields, 1)).alias("name"),
        F.when(good & (f == F.lit(NUMBER)), number).alias("n"),
        "line",
        "reason",
    )


def write_feeds(lines: DataFrame, out_dir: str, mode: str = "error") -> None:
    """The parsed lines with a folder per feed (``parsed/feed=<name>``), and the rejected ones (``quarantine``)."""
    socket_feed_router(lines).where("ok").write.mode(mode).partitionBy("feed").parquet(f"{out_dir}/parsed")
    feed_line_quarantine(lines).write.mode(mode).parquet(f"{out_dir}/quarantine")


# Sender feed -----------------------------------------------------------------


def sensor_route_side_outputs(lines: DataFrame) -> DataFrame:
    """Sender lines routed to ``s1``, ``s2`` or ``main`` by exact id; short lines rejected."""
    parsed = valid(parse_pair_line(feed(lines, SENDER), "line", "id", "name"))
    route = first_match_route(
        [("s1", F.col("id") == F.lit("s1")), ("s2", F.col("id") == F.lit("s2"))], "main"
    )
    return parsed.select("seq", route.alias("route"), "id", "name")


def sender_line_quarantine(lines: DataFrame) -> DataFrame:
    """Sender lines without a second field, which no route takes."""
    return quarantine(parse_pair_line(feed(lines, SENDER)), ["seq", "line"])


def route_outputs(routed: DataFrame, route: str) -> DataFrame:
    """The rows of one route; the routes partition the input."""
    return routed.where(F.col("route") == F.lit(route))


def write_routes(routed: DataFrame, out_dir: str, mode: str = "error") -> None:
    """Every route as its own output folder (``route=<name>``), written in one pass."""
    routed.write.mode(mode).partitionBy("route").parquet(out_dir)


# Number feed -----------------------------------------------------------------


def rejected_output_lines(lines: DataFrame) -> DataFrame:
    """Lines without a second field, once for each output job that leaves them out: job, seq, line."""
    jobs = F.when(F.col("feed") == SENSOR, F.array(F.lit("kafka_keyed_forward"), F.lit("sensor_jdbc_append"))).when(
        F.col("feed") == SENDER, F.array(F.lit("sensor_route_side_outputs"))
    )
    return lines.where(F.size(comma_fields("line")) < 2).select(F.explode(jobs).alias("job"), "seq", "line")


def write_rejected_lines(rejected: DataFrame, out_dir: str, mode: str = "error") -> None:
    """Write the rejected lines of every job to a folder of its own."""
    rejected.write.mode(mode).partitionBy("job").parquet(out_dir)


def number_parity_partition(lines: DataFrame) -> DataFrame:
    """Accepted numbers in two partitions: even ones in partition 0, odd in 1."""
    parsed = valid(parse_number_line(feed(lines, NUMBER), "line", "n", 32))
    labelled = parsed.select("seq", "n", F.pmod(F.col("n"), F.lit(2)).cast("int").alias("partition"))
    return partition_by_value(labelled, F.col("partition"), 2)


def number_line_quarantine(lines: DataFrame) -> DataFrame:
    """Number lines that are no 32-bit integer."""
    return quarantine(parse_number_line(feed(lines, NUMBER), "line", "n", 32), ["seq", "line"])


# Union and forwarding --------------------------------------------------------


def union_all_streams(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Sensor lines, sender lines and decodable Kafka values as one line stream."""
    sensor = feed(lines, SENSOR).select(F.lit("sensor").alias("origin"), "line")
    sender = feed(lines, SENDER).select(F.lit("sender").alias("origin"), "line")
    kafka = records.where(is_valid_utf8("value")).select(
        F.lit("kafka").alias("origin"), decode_utf8("value").alias("line")
    )
    return sensor.unionByName(sender).unionByName(kafka)


def sensor_jdbc_rows(lines: DataFrame) -> DataFrame:
    """Rows appended to table ``ws``: (seq, id, ts) as received; short lines rejected."""
    parsed = valid(parse_pair_line(sensor_feed(lines), "line", "id", "ts"))
    return parsed.select("seq", "id", "ts")


def kafka_value_records(lines: DataFrame) -> DataFrame:
    """Sensor lines as keyless Kafka records; the value is the line's UTF-8 bytes."""
    return sensor_feed(lines).select(
        "seq", F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value")
    )


def kafka_keyed_records(lines: DataFrame) -> DataFrame:
    """Sensor lines as keyed records: field 1 the key, field 2 the value."""
    parsed = valid(parse_pair_line(sensor_feed(lines), "line", "_k", "_v"))
    return parsed.select("seq", F.encode("_k", "UTF-8").alias("key"), F.encode("_v", "UTF-8").alias("value"))


def forwarded_records(lines: DataFrame) -> DataFrame:
    """Sensor lines as Kafka records that carry their identity for exactly-once reading.

    Spark's Kafka sink retries whole micro-batches, so a record can be
    written twice after a failure. Each record therefore carries its line's
    ``seq`` as a header (and uses it as the key) so that readers, or
    ``delivered_once``, keep one copy per seq: at-least-once writing plus
    idempotent reading gives each line exactly once.
    """
    return sensor_feed(lines).select(
        "seq",
        F.encode(F.col("seq").cast("string"), "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
        seq_header().alias("headers"),
    )


def delivered_once(records: DataFrame) -> DataFrame:
    """Read side of the forward: one record per ``seq`` header, replays dropped."""
    seq = F.expr("cast(cast(filter(headers, h -> h.key = 'seq')[0].value as string) as bigint)")
    return records.withColumn("seq", seq).dropDuplicates(["seq"])


def hourly_archive_rows(lines: DataFrame, pattern: str = "yyyy-MM-dd HH") -> DataFrame:
    """Every line with the arrival-hour bucket it is archived under (UTC)."""
    return lines.select("seq", format_utc("arrived_at", pattern).alias("bucket"), "line")


# Jobs ------------------------------------------------------------------------


def parse_sensor_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return parse_sensor_lines(lines)


def socket_feed_router_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return socket_feed_router(lines)


def sensor_route_side_outputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return sensor_route_side_outputs(lines)


def number_parity_partition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return number_parity_partition(lines)


def union_all_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, records = load(spark, base_dir, "socket_lines", "kafka_records")
    return union_all_streams(lines, records)


def sensor_jdbc_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return sensor_jdbc_rows(lines)


def kafka_value_forward_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return kafka_value_records(lines)


def kafka_keyed_forward_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return kafka_keyed_records(lines)


def sensor_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return sensor_line_quarantine(lines)


def short_sensor_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return short_sensor_line_quarantine(lines)


def sender_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return sender_line_quarantine(lines)


def number_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return number_line_quarantine(lines)


def feed_line_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return feed_line_quarantine(lines)


def rejected_output_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_output_lines(*load(spark, base_dir, "socket_lines"))


def exactly_once_kafka_forward_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return forwarded_records(lines)


def hourly_file_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return hourly_archive_rows(lines)


_F = sql.comma_fields("line")

PARSED_SENSOR_LINES_SQL = f"""
WITH p AS (SELECT seq, {_F} AS f FROM socket_lines WHERE feed = 'sensor')
SELECT seq, f[1] AS sensor_id, to_timestamp({sql.int64('f[2]')}) AS event_time, {sql.int32('f[3]')} AS vc
FROM p WHERE len(f) >= 2 AND {sql.int64('f[2]')} IS NOT NULL AND (len(f) < 3 OR {sql.int32('f[3]')} IS NOT NULL)"""

FEED_ROUTER_SQL = f"""
WITH p AS (SELECT seq, feed, line, {_F} AS f FROM socket_lines),
k AS (SELECT *, CASE
    WHEN feed = 'sensor' THEN len(f) >= 2 AND {sql.int64('f[2]')} IS NOT NULL
                              AND (len(f) < 3 OR {sql.int32('f[3]')} IS NOT NULL)
    WHEN feed = 'sender' THEN len(f) >= 2
    WHEN feed = 'number' THEN {sql.int64('line')} IS NOT NULL
    WHEN feed = 'words' THEN true
    ELSE false END AS ok FROM p)
SELECT seq, feed, ok,
  CASE WHEN ok AND feed IN ('sensor', 'sender') THEN f[1] END AS sensor_id,
  CASE WHEN ok AND feed = 'sensor' THEN {sql.int64('f[2]')} END AS event_s,
  CASE WHEN ok AND feed = 'sensor' THEN {sql.int32('f[3]')} END AS vc,
  CASE WHEN ok AND feed = 'sender' THEN f[2] END AS name,
  CASE WHEN ok AND feed = 'number' THEN {sql.int64('line')} END AS n
FROM k"""

SENSOR_LINE_QUARANTINE_SQL = f"""
WITH p AS (SELECT seq, line, {_F} AS f FROM socket_lines WHERE feed = 'sensor')
SELECT seq, line, CASE
    WHEN len(f) < 2 THEN 'too few fields'
    WHEN {sql.int64('f[2]')} IS NULL THEN 'event time is not a 64-bit integer'
    ELSE 'level is not a 32-bit integer' END AS reason
FROM p WHERE len(f) < 2 OR {sql.int64('f[2]')} IS NULL OR (len(f) >= 3 AND {sql.int32('f[3]')} IS NULL)"""

SHORT_SENSOR_LINES_SQL = f"""
SELECT seq, line, 'too few fields' AS reason FROM socket_lines WHERE feed = 'sensor' AND len({_F}) < 2"""

SHORT_SENDER_LINES_SQL = f"""
SELECT seq, line, 'too few fields' AS reason FROM socket_lines WHERE feed = 'sender' AND len({_F}) < 2"""

BAD_NUMBER_LINES_SQL = f"""
SELECT seq, line, 'not an integer' AS reason FROM socket_lines WHERE feed = 'number' AND {sql.int32('line')} IS NULL"""

REJECTED_FEED_LINES_SQL = f"""
SELECT seq, 'sensor' AS feed, line, reason FROM ({SENSOR_LINE_QUARANTINE_SQL})
UNION ALL SELECT seq, 'sender', line, reason FROM ({SHORT_SENDER_LINES_SQL})
UNION ALL SELECT seq, 'number', line, 'not an integer' FROM socket_lines
WHERE feed = 'number' AND {sql.int64('line')} IS NULL"""

ROUTED_SENDER_LINES_SQL = f"""
WITH p AS (SELECT seq, {_F} AS f FROM socket_lines WHERE feed = 'sender')
SELECT seq, CASE WHEN f[1] = 's1' THEN 's1' WHEN f[1] = 's2' THEN 's2' ELSE 'main' END AS route,
       f[1] AS id, f[2] AS name
FROM p WHERE len(f) >= 2"""

NUMBER_PARITY_SQL = f"""
WITH p AS (SELECT seq, {sql.int32('line')} AS n FROM socket_lines WHERE feed = 'number')
SELECT seq, n, CAST(((n % 2) + 2) % 2 AS INTEGER) AS "partition" FROM p WHERE n IS NOT NULL"""

UNION_ALL_LINES_SQL = """
SELECT 'sensor' AS origin, line FROM socket_lines WHERE feed = 'sensor'
UNION ALL SELECT 'sender', line FROM socket_lines WHERE feed = 'sender'
UNION ALL SELECT 'kafka', try(decode(value)) FROM kafka_records WHERE try(decode(value)) IS NOT NULL"""

JDBC_ROWS_SQL = f"""
WITH p AS (SELECT seq, {_F} AS f FROM socket_lines WHERE feed = 'sensor')
SELECT seq, f[1] AS id, f[2] AS ts FROM p WHERE len(f) >= 2"""

KAFKA_VALUE_RECORDS_SQL = """
SELECT seq, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM socket_lines WHERE feed = 'sensor'"""

FORWARDED_RECORDS_SQL = """
SELECT seq, encode(CAST(seq AS VARCHAR)) AS key, encode(line) AS value,
       [{'key': 'seq', 'value': encode(CAST(seq AS VARCHAR))}] AS headers
FROM socket_lines WHERE feed = 'sensor'"""

KAFKA_KEYED_RECORDS_SQL = f"""
WITH p AS (SELECT seq, {_F} AS f FROM socket_lines WHERE feed = 'sensor')
SELECT seq, encode(f[1]) AS key, encode(f[2]) AS value FROM p WHERE len(f) >= 2"""

HOURLY_ARCHIVE_SQL = """
SELECT seq, strftime(timezone('UTC', arrived_at), '%Y-%m-%d %H') AS bucket, line FROM socket_lines"""

REJECTED_OUTPUT_LINES_SQL = f"""
SELECT job, seq, line FROM socket_lines JOIN (VALUES
  ('sensor', 'kafka_keyed_forward'), ('sensor', 'sensor_jdbc_append'), ('sender', 'sensor_route_side_outputs')) AS jobs(feed, job) USING (feed)
WHERE len({sql.comma_fields("line")}) < 2"""
