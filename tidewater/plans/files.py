"""Landed text files as wholes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.common import load

DIGEST_PARTS = range(1, 61, 15)  # a SHA-256 digest as four numbers of 15 hex digits


def landed_file_copies(files: DataFrame) -> DataFrame:
    """Files whose lines all equal those of another one: path, original_path, line_count.

    The original is the file modified first (ties: the smaller path). Files
    are compared by the digests of their numbered lines, combined in any
    order, so no file is gathered in one task.
    """
    lines = files.groupBy("path", "line_no").agg(F.min("line").alias("line"), F.max("modified_at").alias("modified_at"))
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    parts = [F.bit_xor(F.conv(F.substring(digest, i, 15), 16, 10).cast("long")).alias(f"_h{i}") for i in DIGEST_PARTS]
    content = ["line_count", *[f"_h{i}" for i in DIGEST_PARTS]]
    whole = lines.groupBy("path").agg(F.count("line_no").alias("line_count"), F.max("modified_at").alias("modified_at"), *parts)
    first = whole.groupBy(*content).agg(F.min(F.struct("modified_at", "path"))["path"].alias("original_path"), F.count("path").alias("_n"))
    copies = whole.join(first.where("_n > 1").drop("_n"), content).where("path != original_path")
    return copies.select("path", "original_path", "line_count")


def landed_file_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_file_copies(*load(spark, base_dir, "text_files"))


LANDED_FILE_COPIES_SQL = """
WITH lines AS (SELECT path, line_no, min(line) AS line, max(modified_at) AS m FROM text_files GROUP BY ALL),
whole AS (SELECT path, count(*) AS line_count, max(m) AS m, list({'n': line_no, 'l': line} ORDER BY line_no) AS content FROM lines GROUP BY path),
ranked AS (SELECT path, line_count, first_value(path) OVER (PARTITION BY content ORDER BY m, path) AS original_path FROM whole)
SELECT path, original_path, line_count FROM ranked WHERE path <> original_path"""
