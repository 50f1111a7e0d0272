"""Incremental, restartable ingest of landed text files.

Files landing in a folder are picked up by Spark's file stream source, each
file once: the source records every file it has planned in the checkpoint's
offset log, and the file sink commits each micro-batch through its own
metadata log, so a stop at any point followed by a restart neither loses nor
repeats a line. Files are read whole (``wholetext``) and split on line feeds
here, which keeps line numbers and keeps carriage returns inside lines;
Spark's line reader would treat a carriage return as a line end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def landed_file_lines(
    spark: SparkSession,
    landing_dir: str,
    path_root: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of (path, line_no, line, modified_at) for files landing under ``landing_dir``.

    Files are taken oldest first by modification time. ``path`` is the file's
    path below ``path_root`` (with a leading ``/``) when a root is given.
    A final line feed ends the last line rather than starting an empty one.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return lines_of_files(files, path_root)


def lines_of_files(files: DataFrame, path_root: str | None = None) -> DataFrame:
    """Split whole-file rows (value, file_path, modified_at) into numbered lines."""
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    path = F.col("file_path")
    if path_root is not None:
        root = path_root.rstrip("/")
        path = F.regexp_replace(F.regexp_replace(path, r"^file:(//)?", ""), "^" + _regex_literal(root), "")
    exploded = files.select(
        path.alias("path"),
        "modified_at",
        F.posexplode(F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))).alias(
            "_i", "line"
        ),
    )
    return exploded.select("path", (F.col("_i") + F.lit(1)).cast("long").alias("line_no"), "line", "modified_at")


def _regex_literal(text: str) -> str:
    import re

    return re.escape(text)


def start_ingest(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the streamed lines to a Parquet table, committing through the checkpoint."""
    writer = (
        lines.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, path_root: str | None = None
) -> None:
    """Ingest every file landed so far and stop; call again after more files land."""
    query = start_ingest(landed_file_lines(spark, landing_dir, path_root), table_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingested_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table as committed (files of unfinished batches are ignored)."""
    return spark.read.parquet(table_dir)


def with_exact_times(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ingested lines with the modification times of a manifest (path, modified_at).

    File systems keep milliseconds at best; senders that need finer times land
    a manifest beside their files. Files it doesn't list keep their own time.
    """
    exact = manifest.select("path", F.col("modified_at").alias("_exact")).dropDuplicates(["path"])
    out = lines.join(exact, "path", "left")
    return out.withColumn("modified_at", F.coalesce("_exact", "modified_at")).select(lines.columns)
