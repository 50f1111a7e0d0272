"""Near-duplicate vectors by iterative quantisation.

A rotation is learned that makes the signs of the rotated components good
binary codes; several rotations give several codes. Pieces of the codes are
the keys of multi-index Hamming tables, and vectors that share a key are
compared by the cosine of the original vectors.

Equal vectors are compared once, with their number as weight. A table entry
carries its vector, so a bucket is compared where it lies: a task returns link
counts and a few links per component, never pairs. A bucket too large for one
task is dealt into parts, and every pair of parts is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import connected_components, map_whole_groups
from tidewater.llm.store import keep, read

COSINE = 0.9
SAMPLE = 10_000
ROTATIONS = 4
KEY_BITS = 12
PART_ROWS = 2_000


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, turns: int = 30) -> np.ndarray:
    """Rotations that bring the vectors close to the corners of a cube, side by side.

    Each starts at random and alternates between the nearest corners and the
    best rotation towards them.
    """
    random = np.random.default_rng(11)
    dims = sample.shape[1]
    out = []
    for _ in range(rotations):
        rotation, _ = np.linalg.qr(random.normal(size=(dims, dims)))
        for _ in range(turns if len(sample) else 0):
            corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
            u, _, v = np.linalg.svd(sample.T @ corners)
            rotation = u @ v
        out.append(rotation)
    return np.hstack(out)


def table_keys(vectors: np.ndarray, rotations: np.ndarray, key_bits: int = KEY_BITS) -> np.ndarray:
    """One column per table: ``key_bits`` neighbouring signs of the codes as a number."""
    codes = vectors @ rotations >= 0
    # A code's bits that fill no key are left out, so no key mixes two codes.
    dims, bits = vectors.shape[1], min(key_bits, vectors.shape[1])
    used = [c + i for c in range(0, rotations.shape[1], dims) for i in range(dims // bits * bits)]
    return codes[:, used].reshape(len(vectors), -1, bits) @ (1 << np.arange(bits))


def _unit(embedding: np.ndarray | None) -> np.ndarray | None:
    if embedding is None or not len(embedding):
        return None
    vector = np.array([np.nan if x is None else x for x in embedding] if embedding.dtype == object else embedding, np.float64)
    with np.errstate(all="ignore"):
        scaled = vector / np.abs(vector).max()
        unit = scaled / np.sqrt((scaled * scaled).sum())
    return unit if np.isfinite(unit).all() else None


def _entries(rotations: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, group in batch.groupby(batch["unit"].str.len() // 8):
                vectors = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group), -1)
                keys = table_keys(vectors, rotations[dims])
                rows = group.loc[group.index.repeat(keys.shape[1])]
                tables = np.tile(np.arange(keys.shape[1]), len(group))
                yield rows.assign(dims=dims, tbl=tables, key=keys.ravel(), keys=[k.astype(np.int32).tobytes() for k in keys for _ in k])

    return run


def _stars(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the edges (i, j) connect it with."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(cosine: float):
    """Links within a part, or between two parts, of each of many buckets: (a, -1, number) and (a, b, 0)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = rows[["dims", "tbl", "key", "p", "q"]].to_numpy()
        edges = np.flatnonzero((bucket[1:] != bucket[:-1]).any(axis=1)) + 1
        part, unit, keys = rows["part"].to_numpy(), rows["unit"].to_numpy(), rows["keys"].to_numpy()
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for start, end in zip([0, *edges], [*edges, len(rows)], strict=True):
            _, table, _, p, q = bucket[start]
            vectors = np.frombuffer(b"".join(unit[start:end]), np.float64).reshape(end - start, -1)
            if p == q:
                i, j = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
            else:
                a, b = np.flatnonzero(part[start:end] == p), np.flatnonzero(part[start:end] == q)
                i, j = np.nonzero(vectors[a] @ vectors[b].T >= cosine)
                i, j = a[i], b[j]
            if len(i):
                # A pair counts in the first table that brings it together.
                earlier = np.frombuffer(b"".join(keys[start:end]), np.int32).reshape(end - start, -1)[:, :table]
                first = np.ones(len(i), bool)
                for column in earlier.T:
                    first &= column[i] != column[j]
                left.append(i[first] + start)
                right.append(j[first] + start)
        i, j = np.concatenate(left), np.concatenate(right)
        ids, copies, n = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), len(rows)
        links = pd.DataFrame({"a": ids, "b": -1, "n": np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)})
        joins = pd.DataFrame({"a": ids, "b": ids[_stars(n, i, j)], "n": 0})
        return pd.concat([links[links["n"] > 0], joins[joins["a"] != joins["b"]]]).astype("int64")

    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, sample: int = SAMPLE, part_rows: int = PART_ROWS) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``cosine``.

    Columns: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable, itself included) and kept (it is that one).
    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing; neither do vectors of different lengths. Repeated rows
    of a vec_id count once. Rows without a vec_id and other columns are ignored. Rotations are learned
    from at most ``sample`` vectors; all vectors are indexed. No link is
    below the threshold; pairs that share no table key are missed.
    """

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_unit(x) for x in batch["embedding"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": [None if u is None else u.tobytes() for u in found]})

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
    vectors = keep(rows.mapInPandas(units, "vec_id long, unit binary").dropDuplicates(["vec_id"]), "vectors")
    usable = vectors.where("unit is not null")
    classes = keep(usable.groupBy("unit").agg(F.min("vec_id").alias("rep"), F.count("vec_id").alias("copies")), "vectors")
    rotations = {}
    for row in classes.select((F.length("unit") / 8).cast("int").alias("dims")).distinct().toLocalIterator():
        some = classes.where(F.length("unit") == 8 * row["dims"]).orderBy(F.xxhash64("rep")).limit(sample).select("unit").toPandas()
        rotations[row["dims"]] = learn_rotations(np.frombuffer(b"".join(some["unit"]), np.float64).reshape(len(some), -1))
    entries = classes.select(F.col("rep").alias("vec_id"), "copies", "unit").mapInPandas(
        _entries(rotations), "vec_id long, copies long, unit binary, dims int, tbl int, key int, keys binary"
    )
    bucket = ["dims", "tbl", "key"]
    sizes = entries.groupBy(*bucket).agg(F.count("key").alias("n")).where("n > 1")
    dealt = (
        entries.join(sizes, bucket)
        .withColumn("parts", F.ceil(F.col("n") / part_rows).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")})
        .drop("n", "parts", "other")
    )
    found = keep(map_whole_groups(dealt, [*bucket, "p", "q"], _compare(cosine), "a long, b long, n long"), "vector-links")
    links = found.where("n > 0").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("links"))
    components = connected_components(found.where("n = 0").select("a", "b")).select(F.col("node").alias("rep"), "component")
    member = vectors.join(classes, "unit", "left").select("vec_id", "rep", "copies")
    component = F.coalesce("component", "rep", "vec_id")
    return member.join(links, "rep", "left").join(components, "rep", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings", "vec_id", "embedding"))
