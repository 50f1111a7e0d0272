"""Word counting over the words feed and over landed text files.

Lines split on the single space character the way a Java ``split(" ")``
does after trailing spaces are dropped (see ``functions.space_tokens``). A
running count in arrival order is a per-word running sum; hot words are
spread over arrival buckets by ``scans.keyed_row_number`` instead of sorting
all their occurrences in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import micros
from tidewater.operators.ranking import most_frequent
from tidewater.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_row_number, plan_buckets
from tidewater.operators.windows import ingest_window_start_us
from tidewater.operators.words import tokenize, word_counts
from tidewater.plans import sql
from tidewater.plans.common import load
from tidewater.plans.feeds import WORDS, feed


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token of each words-feed line: (seq, pos, token)."""
    return tokenize(feed(lines, WORDS), "line", ["seq"], "pos", "token")


def socket_word_count_final(lines: DataFrame) -> DataFrame:
    """Final count of every distinct word of the words feed."""
    return word_counts(tokenize(feed(lines, WORDS), "line", [], "pos", "word"), "word", "count")


def socket_word_count_running(lines: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every token in arrival order, its word's running total so far."""
    tokens = tokenize(feed(lines, WORDS), "line", ["seq"], "pos", "word")
    buckets = plan_buckets(lines.select("seq"), F.col("seq"), rows_per_bucket)
    counted = keyed_row_number(tokens, ["word"], ["seq", "pos"], F.col("seq"), "count", rows_per_bucket, buckets)
    return counted.select("seq", "pos", "word", "count")


def file_word_count(files: DataFrame) -> DataFrame:
    """Word count over every line of every landed file (copies count again)."""
    return word_counts(tokenize(files, "line", [], "pos", "word"), "word", "count")


def file_word_count_running(files: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running word totals with files taken in modification order."""
    tokens = tokenize(files, "line", ["path", "line_no", "modified_at"], "pos", "word")
    counted = keyed_row_number(
        tokens,
        ["word"],
        ["modified_at", "path", "line_no", "pos"],
        micros("modified_at"),
        "count",
        rows_per_bucket,
        plan_buckets(files.select("modified_at"), micros("modified_at"), rows_per_bucket),
    )
    return counted.select("path", "line_no", "pos", "word", "count")


def words_top_n_per_window(lines: DataFrame, size_s: int = 10, n: int = 2) -> DataFrame:
    """The ``n`` most frequent words per tumbling ingest window of the words feed.

    Ties go to the word that sorts first. Counting folds map-side per
    (window, word) before the shuffle.
    """
    tokens = tokenize(feed(lines, WORDS), "line", ["arrived_at"], "pos", "word")
    counts = tokens.groupBy(ingest_window_start_us("arrived_at", size_s).alias("_ws"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = most_frequent(counts, ["_ws"], "word", "count", n, "rank")
    return ranked.select(
        F.timestamp_micros("_ws").alias("window_start"),
        "rank",
        "word",
        "count",
    )


def tokenize_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return tokenize_lines(lines)


def socket_word_count_final_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return socket_word_count_final(lines)


def socket_word_count_running_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return socket_word_count_running(lines)


def file_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (files,) = load(spark, base_dir, "text_files")
    return file_word_count(files)


def file_word_count_running_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (files,) = load(spark, base_dir, "text_files")
    return file_word_count_running(files)


def words_top_n_per_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = load(spark, base_dir, "socket_lines")
    return words_top_n_per_window(lines)


_T = sql.space_tokens("line")

_FEED_TOKENS = f"""
SELECT seq, arrived_at, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token
FROM (SELECT seq, arrived_at, {_T} AS t FROM socket_lines WHERE feed = 'words')"""

_FILE_TOKENS = f"""
SELECT path, line_no, modified_at, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token
FROM (SELECT path, line_no, modified_at, {_T} AS t FROM text_files)"""

FEED_TOKENS_SQL = f"""
SELECT seq, CAST(pos AS INTEGER) AS pos, token FROM ({_FEED_TOKENS})"""

FEED_WORD_COUNTS_SQL = f"""
SELECT token AS word, count(*) AS "count" FROM ({_FEED_TOKENS}) GROUP BY token"""

FEED_RUNNING_WORD_COUNTS_SQL = f"""
SELECT seq, CAST(pos AS INTEGER) AS pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS "count"
FROM ({_FEED_TOKENS})"""

FILE_WORD_COUNTS_SQL = f"""
SELECT token AS word, count(*) AS "count" FROM ({_FILE_TOKENS}) GROUP BY token"""

FILE_RUNNING_WORD_COUNTS_SQL = f"""
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY modified_at, path, line_no, pos) AS "count"
FROM ({_FILE_TOKENS})"""

WINDOW_TOP_WORDS_SQL = f"""
WITH c AS (SELECT (epoch_us(arrived_at) // 10000000) * 10 AS ws, token, count(*) AS cnt
           FROM ({_FEED_TOKENS}) GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, token) AS INTEGER) AS "rank",
       token AS word, cnt AS "count"
FROM c QUALIFY "rank" <= 2"""
