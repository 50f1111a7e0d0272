"""Reading the landed tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import scratch_path


ROWS_TO_PYTHON = 1_000


def read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a landed table.

    Texts are long, so this has the session send fewer rows to Python at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_TO_PYTHON)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").select(*columns)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, so a lost executor costs no more
    than the stage it ran, and gives the planner true sizes. The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
