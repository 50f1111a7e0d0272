"""Console output with an optional label, for interactive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), "*")


def show(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    labelled(df, label).show(rows, truncate=False)


def start_console(df: DataFrame, label: str | None = None, output_mode: str = "append",
                  rows: int = 20) -> StreamingQuery:
    return (
        labelled(df, label).writeStream.format("console")
        .option("truncate", "false").option("numRows", str(rows))
        .outputMode(output_mode).start()
    )
