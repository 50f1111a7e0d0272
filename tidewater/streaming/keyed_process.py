"""A callback per key with state of its own, fed in order and in pieces.

Spark's stateful processors get a key's rows of a micro-batch in no order, so
one that needs order must hold them all. Here Spark sorts the rows first,
spilling to disk where it must, and the callback takes them one Arrow batch at a
time: however many rows a key has, its task holds one piece and the key's state.
The states lie in a table with one version per micro-batch, so a repeated
micro-batch starts from the same states again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.carried import CarriedTable, _start
from tidewater.streaming.late_split import parquet_sink

# Takes the key, its state (None at first) and its next rows in order; returns
# the new state (None to forget the key) and the rows to write, if any.
Process = Callable[[tuple, dict | None, pd.DataFrame], tuple[dict | None, pd.DataFrame | None]]

HELD = "_held"
ROWS_OUT = 10_000


def process_in_order(rows: DataFrame, states: DataFrame, keys: Sequence[str], order: Sequence[str], process: Process, output: str) -> DataFrame:
    """Run ``process`` over each key's rows in ``order``, starting from ``states``.

    ``states`` has the key columns and those of the state; ``output`` is the
    schema of the rows that the callback returns. The result holds both, each in
    a struct: ``state`` with every key's last state, ``row`` with the output.
    Columns of the rows and of the state may have the same names.
    """
    keys, spark = list(keys), rows.sparkSession
    row_type = spark.createDataFrame([], output).schema
    result = to_arrow_schema(spark.createDataFrame([], states.schema).select(F.struct("*").alias("state"), F.lit(None).cast(row_type).alias("row")).schema)
    state_type, out_type = result.field("state").type, result.field("row").type
    columns, held_columns = rows.columns, states.columns

    old = states.select(*keys, F.struct(*held_columns).alias(HELD))
    both = old.unionByName(rows.select(*keys, F.struct(*columns).alias("_row")), allowMissingColumns=True)
    # A key's state comes before its rows.
    placed = both.repartition(*keys).sortWithinPartitions(*keys, F.col(HELD).isNull(), *[F.col("_row")[c] for c in order])

    def packed(states: list[dict], frames: list[pd.DataFrame]) -> pa.RecordBatch:
        rows = pa.Table.from_pandas(pd.concat(frames), pa.schema(list(out_type)), preserve_index=False).to_struct_array().combine_chunks() if frames else pa.nulls(0, out_type)
        state = pa.concat_arrays([pa.array(states, state_type), pa.nulls(len(rows), state_type)])
        row = pa.concat_arrays([pa.nulls(len(states), out_type), rows.cast(out_type)])
        return pa.RecordBatch.from_arrays([state, row], schema=result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, states, frames, waiting = None, None, [], [], 0
        for batch in batches:
            start = 0
            for found, group in groupby(zip(*[batch.column(k).to_pylist() for k in keys], strict=True)):
                piece = batch.slice(start, sum(1 for _ in group))
                start += piece.num_rows
                if found != key:
                    if state is not None:
                        states.append({**state, **dict(zip(keys, key, strict=True))})
                    key, state = found, None
                if piece.column(HELD)[0].is_valid:
                    state = piece.column(HELD)[0].as_py()
                    piece = piece.slice(1)
                if piece.num_rows:
                    new = pa.Table.from_arrays(piece.column("_row").flatten(), names=columns).to_pandas(integer_object_nulls=True)
                    state, out = process(key, state, new)
                    if out is not None and len(out):
                        frames.append(out)
                        waiting += len(out)
                if waiting + len(states) >= ROWS_OUT:
                    yield packed(states, frames)
                    states, frames, waiting = [], [], 0
        if state is not None:
            states.append({**state, **dict(zip(keys, key, strict=True))})
        yield packed(states, frames)

    return placed.mapInArrow(run, f"state {states.schema.simpleString()}, row {row_type.simpleString()}")


def start_keyed_process(stream: DataFrame, keys: Sequence[str], order: Sequence[str], process: Process, states: CarriedTable, output: str,
                        out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``process`` over a stream, writing what it returns to ``out_dir``.

    Rows are in order within a micro-batch; ``states.schema`` names the key
    columns and those of the state. Keys must not be null.
    """
    out = parquet_sink(out_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        done = process_in_order(batch, states.before(batch.sparkSession, batch_id), keys, order, process, output).persist()
        try:
            out(done.where("row is not null").select("row.*"), batch_id)
            states.save(done.where("state is not null").select("state.*"), batch_id)
        finally:
            done.unpersist()

    return _start(stream, step, checkpoint_dir, trigger)
