"""User callbacks where a Column expression cannot say it.

Operators take Column expressions first. These helpers accept a fold written
with Column functions, or plain Python over pandas frames, and run it inside
Spark: a fold becomes the higher-order ``aggregate`` over a group's ordered
values (JVM-side, no Python); per-group and per-batch Python functions go
through Arrow with ``applyInPandas`` and ``mapInPandas``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    merge: Callable[[Column, Column], Column],
    out: str = "folded",
) -> DataFrame:
    """Left fold of ``value`` per group in ``order`` order, like a reduce function.

    ``merge(acc, x)`` is a Column expression; the first value seeds the fold,
    so a group of one row yields its value unchanged.
    """
    ordered = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))), lambda p: p["v"]
    )
    folded = df.groupBy(*keys).agg(ordered.alias("_vals"))
    result = F.aggregate(F.slice("_vals", 2, F.greatest(F.size("_vals") - 1, F.lit(0))), F.element_at("_vals", 1), merge)
    return folded.select(*keys, result.alias(out))


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    create: Callable[[], Any],
    add: Callable[[Any, tuple], Any],
    merge: Callable[[Any, Any], Any],
    result: Callable[[Any], tuple],
    schema: str,
    held_keys: int = 100_000,
) -> DataFrame:
    """Aggregate each group with an accumulator of the caller's own.

    ``add`` puts a row into an accumulator, ``merge`` combines two, and
    ``result`` gives the values for ``schema``, a list such as ``"n long, mean
    double"``; each of them may change and return what it is given. Rows are
    accumulated before the shuffle, so a frequent key sends about one
    accumulator per task. A task that holds over ``held_keys`` of them sends
    those with the fewest rows ahead. Order among rows isn't kept.
    """
    names = list(keys)
    key_fields = [df.schema[k] for k in names]
    partial = StructType([*key_fields, StructField("_acc", BinaryType())])

    def sent(held: dict[tuple, list], chosen: list[tuple]) -> pd.DataFrame:
        rows = [(*key, pickle.dumps(held.pop(key)[1])) for key in chosen]
        return pd.DataFrame(rows, columns=[*names, "_acc"], dtype=object)

    def before_shuffle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list] = {}
        for batch in batches:
            own = batch[names].astype(object).where(batch[names].notna(), None)
            for key, row in zip(own.itertuples(index=False, name=None), batch.itertuples(index=False), strict=True):
                entry = held.setdefault(key, [0, None])
                entry[1] = add(create() if entry[0] == 0 else entry[1], row)
                entry[0] += 1
            if len(held) > held_keys:
                yield sent(held, sorted(held, key=lambda k: held[k][0])[: len(held) // 2 + 1])
        yield sent(held, list(held))

    def after_shuffle(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        values = result(reduce(merge, map(pickle.loads, parts["_acc"])))
        return pd.DataFrame([(*parts.iloc[0][names], *values)], dtype=object)

    out = StructType([*key_fields, *StructType.fromDDL(schema).fields])
    return df.mapInPandas(before_shuffle, partial).groupBy(*names).applyInPandas(after_shuffle, out)


def process_groups(
    df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Run ``fn`` on each group's rows as one pandas frame (a window-process callback)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_batches(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Run ``fn`` on Arrow batches of rows (a per-row map or flat-map callback)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
