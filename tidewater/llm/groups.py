"""Whole groups in Python tasks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import keep


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each group of equal ``keys``.

    Rows are sorted by key inside each partition and streamed, so a task
    holds one group at a time, and thousands of small groups cost no more
    than their rows. Callers bound the size of a group.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            if batch.empty:
                continue
            key = batch[keys].apply(tuple, axis=1) if len(keys) > 1 else batch[keys[0]]
            cuts = [0, *(i for i, same in enumerate((key == key.shift()).tolist()) if i and not same), len(batch)]
            out = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if held and key.iat[a] != last:
                    out.append(fn(pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]))
                    held = []
                held.append(batch.iloc[a:b].reset_index(drop=True))
                last = key.iat[a]
            if out:
                yield pd.concat(out, ignore_index=True)
        if held:
            yield fn(pd.concat(held, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def map_whole_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Like ``map_groups``, but ``fn`` gets many groups at once, each of them whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            if held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
                # The last group of this batch began in it; all before are complete.
                open_rows = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
                yield fn(pd.concat([*held, batch[~open_rows]], ignore_index=True))
                held, batch = [], batch[open_rows]
            held.append(batch)
        if held:
            yield fn(pd.concat(held, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def forest(edges: DataFrame) -> DataFrame:
    """Replace the edges of each task by a star for each of its components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while parent.get(root, root) != root:
                root = parent[root]
            while parent.get(x, x) != root:
                parent[x], x = root, parent[x]
            return root

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
                x, y = find(a), find(b)
                if x != y:
                    parent[max(x, y)] = min(x, y)
        if parent:
            found = [(x, find(x)) for x in list(parent)]
            yield pd.DataFrame([(x, r) for x, r in found if x != r], columns=["a", "b"], dtype="int64")

    return edges.mapInPandas(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node it can reach.

    Alternates large-star and small-star steps until nothing changes: every
    node links its larger neighbours, then its smaller ones, to the smallest
    of them. Each step is a grouped minimum and a join, so a node with very
    many neighbours is never gathered in one place. Edges that are null or
    join a node with itself are ignored; nodes without an edge are not
    returned. Columns: node, component.
    """
    now = keep(forest(edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))).distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = low.groupBy("a").agg(F.min("b").alias("m"))
        small = low.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        now = keep(small.where("a <> b").distinct(), "edges")
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
