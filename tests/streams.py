"""Replaying small tables as landed files, and running streams to completion."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq


def land_in_chunks(df, order: list[str], chunks: int, folder: str | None = None, start: int = 0) -> str:
    """Write ``df`` sorted by ``order`` as ``chunks`` Parquet files with increasing modification times."""
    folder = folder or tempfile.mkdtemp(prefix="landed-")
    table = df.orderBy(*order).toArrow()
    bounds = np.linspace(0, table.num_rows, chunks + 1).astype(int)
    for i in range(chunks):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = 1_700_000_000 + start + i
        os.utime(path, (stamp, stamp))
    return folder


def run_to_end(stream, name: str, mode: str = "append", checkpoint: str | None = None):
    """Run a streaming DataFrame over all landed input into a memory table and return it."""
    checkpoint = checkpoint or tempfile.mkdtemp(prefix="ckpt-")
    query = (
        stream.writeStream.format("memory")
        .queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert query.exception() is None, query.exception()
    return stream.sparkSession.table(name)


def run_to_table(stream, table_dir: str, checkpoint: str):
    """Run a stream over all landed input into a Parquet table (restartable) and return the table."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert query.exception() is None, query.exception()
    return stream.sparkSession.read.parquet(table_dir)
