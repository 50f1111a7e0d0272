"""Text inputs: files read as lines, live socket feeds and replayed landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files under ``path``, with the file path.

    Only a line feed ends a line; carriage returns stay in it.
    """
    return spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file_path"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land under ``path``; each file is read once."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed, stamped with their arrival time.

    A socket feed cannot be replayed after a failure, so use it for
    interactive runs; production feeds belong on Kafka or in files.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))
    )


def stream_landed_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed Parquet table read as a stream, file by file in modification order."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
