"""Appending rows to a database table over JDBC.

Rows are inserted in batches of at most ``batch_rows``. Every task commits on
its own, so a write that fails half way leaves rows behind; a retry first reads
which keys the table has and appends only the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_missing(df: DataFrame, key: str, write: Callable[[DataFrame], None], written: Callable[[], DataFrame],
                   retries: int = 3, backoff_s: float = 1.0, resumed: bool = False) -> None:
    """Write ``df``; after a failure, again without the rows whose ``key`` is in ``written()``.

    ``resumed`` says that an earlier run may have written some of the rows.
    ``key`` must be unique. After ``retries`` repeats the error is raised.
    """
    for attempt in range(retries + 1):
        try:
            write(df.join(written().select(key), key, "left_anti").select(df.columns) if attempt or resumed else df)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (attempt + 1))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_rows: int = 3,
                retries: int = 3, backoff_s: float = 1.0, key: str = "seq", resumed: bool = False) -> None:
    """Append ``df`` to an existing or new table, each ``key`` once however often the write is retried."""
    props = {"batchsize": str(batch_rows), **(properties or {})}
    append_missing(
        df,
        key,
        lambda rows: rows.write.jdbc(url, table, mode="append", properties=props),
        lambda: df.sparkSession.read.jdbc(url, table, properties=props),
        retries,
        backoff_s,
        resumed,
    )


def start_jdbc_stream(df: DataFrame, url: str, table: str, checkpoint_dir: str,
                      properties: dict[str, str] | None = None, batch_rows: int = 3,
                      flush_interval: str = "3 seconds", retries: int = 3, key: str = "seq") -> StreamingQuery:
    """Append a stream to an existing table: each trigger (``flush_interval``) writes its rows in small batches.

    The first batch after a start may be one that a stopped run had begun, so
    it leaves out what the table has.
    """
    started = False

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        append_jdbc(batch, url, table, properties, batch_rows, retries, key=key, resumed=not started and batch_id > 0)
        started = True

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=flush_interval)
        .start()
    )
