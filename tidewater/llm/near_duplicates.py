"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation yields two signature values, the smallest and the largest
permuted shingle, so a signature of ``2 * permutations`` values costs half the
hash evaluations of plain MinHash. Bands of the signature find documents that
may be alike; the exact similarity of their full shingle sets decides.

How the work stays distributed:

* documents with equal shingle sets are one class, and only its smallest id
  goes on, so exact copies never meet in pairs;
* documents that share a band bucket are linked to the bucket's smallest id,
  never to each other; the components of these links are families, and any
  two similar documents are in one family;
* each family's shingle sets are sent once to a task that compares them all
  and returns a few links per component, not all pairs. A family too large
  for one task is dealt into parts, and every pair of parts is one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import connected_components, map_groups
from tidewater.llm.hashing import Words, chunks, mix
from tidewater.llm.store import keep, read

SHINGLE_WORDS = 5
ROWS_PER_BAND = 8
MISSED = 1e-4
PART_SHINGLES = 2_000_000
PART_DOCUMENTS = 3_000
ROWS_AT_ONCE = 500


def bands_for(threshold: float, rows: int = ROWS_PER_BAND, missed: float = MISSED) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``missed``."""
    return 2 * math.ceil(math.log(missed) / math.log(1 - threshold**rows) / 2)


def band_hashes(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One row of ``bands`` hashes per set; set ``i`` begins at ``starts[i]``.

    A band joins the minima and maxima of ``rows / 2`` permutations. A
    permutation multiplies 32 hashed bits by an odd number.
    """
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(17)
    out = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for _ in range(rows // 2):
            a, b = random.integers(1 << 32, size=2, dtype=np.uint32)
            permuted = (low ^ b) * (a | np.uint32(1))
            for ends in (np.minimum, np.maximum):
                key = mix(key * np.uint64(31) + ends.reduceat(permuted, starts))
        out[:, band] = key
    return out


def _signatures(bands: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, at = batch["doc_id"].to_numpy(), 0
            for texts in chunks(batch["text"]):
                sets = list(Words(texts).shingle_sets(SHINGLE_WORDS))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                out = pd.DataFrame({"doc_id": ids[at : at + len(texts)], "n_shingles": sizes})
                at += len(texts)
                keys = np.full(len(texts), None, object)
                found = np.full((len(texts), 2), None, object)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for i, row in zip(full, band_hashes(every, starts, bands).view(np.int64), strict=True):
                        keys[i] = row
                    for k, salt in enumerate((1, 2)):
                        found[full, k] = np.add.reduceat(mix(every ^ np.uint64(salt)), starts).view(np.int64)
                yield out.assign(set_a=found[:, 0], set_b=found[:, 1], bands=keys)

    return run


def _links(threshold: float):
    """Links between the documents of one family that reach the threshold, a star per component."""
    per_mille = round(1000 * threshold)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        ids = group["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        n, sizes = len(sets), np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        first = np.concatenate([[True], every[1:] != every[:-1]])
        column = np.cumsum(first, dtype=np.int32) - 1
        del every, order, first
        shared = np.bincount(column) > 1
        at = np.flatnonzero(shared[column])
        column, owner = (np.cumsum(shared, dtype=np.int32) - 1)[column[at]], owner[at]
        common = np.zeros((n, n), np.float32)
        step = max(1, min(int(shared.sum()), (1 << 22) // n))
        cuts = np.searchsorted(column, np.arange(0, shared.sum() + step, step))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            has = np.zeros((n, step), np.float32)
            has[owner[a:b], column[a:b] - k * step] = 1
            # Some rows at a time, so that there is only one table of all pairs; its upper half is enough.
            for i in range(0, n, ROWS_AT_ONCE):
                common[i : i + ROWS_AT_ONCE, i:] += has[i : i + ROWS_AT_ONCE] @ has[i:].T

        def near(i: int) -> np.ndarray:
            both = np.concatenate([common[:i, i], common[i, i:]]).astype(np.int64)
            return 1000 * both >= per_mille * (sizes[i] + sizes - both)

        label = np.full(n, -1)
        out = []
        for i in np.argsort(ids):
            if label[i] < 0:
                label[i], ahead = i, [i]
                while ahead:
                    for j in np.flatnonzero(near(ahead.pop()) & (label < 0)):
                        label[j] = i
                        ahead.append(j)
                        out.append((ids[j], ids[i]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for texts in chunks(batch["text"]):
            rows = batch.iloc[at : at + len(texts)].drop(columns="text")
            at += len(texts)
            yield rows.assign(shingles=[s.tobytes() for s in Words(texts).shingle_sets(SHINGLE_WORDS)])


def near_duplicates(
    documents: DataFrame, threshold: float, part_shingles: int = PART_SHINGLES, part_documents: int = PART_DOCUMENTS
) -> DataFrame:
    """Group documents whose sets of five-word shingles have Jaccard similarity ``threshold`` or more.

    Columns: doc_id, n_shingles (size of the set), component_id (smallest
    doc_id reachable over links, itself included) and kept (it is that one).
    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than five words has one shingle; null, empty and blank texts have
    none and link with nothing. Repeated rows of one doc_id count once. Rows without
    a doc_id and other columns are ignored. Two documents at the threshold are missed with
    probability ``MISSED``; what is linked is exact.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = keep(
        docs.mapInPandas(
            _signatures(bands_for(threshold)),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "signatures",
    )
    classes = keep(
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("rep")),
        "classes",
    )
    members = signed.select("doc_id", "n_shingles", "set_a", "set_b").distinct()
    members = members.join(classes, ["set_a", "set_b", "n_shingles"], "left").select("doc_id", "n_shingles", "rep")
    reps = signed.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    keys = reps.select("doc_id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    families = connected_components(
        keys.join(hubs.select("key", "hub"), "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    )
    sized = families.join(signed.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
    # Both the sets and the table of all pairs of a part must fit into a task.
    needed = F.greatest(F.sum("n_shingles") / part_shingles, F.count("node") / part_documents)
    parts = sized.groupBy("component").agg(F.ceil(needed).cast("int").alias("parts"))
    dealt = (
        families.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .select(F.col("node").alias("doc_id"), "component", "part", "parts")
    )
    sets = docs.join(dealt, "doc_id").mapInPandas(
        _shingle_rows, "doc_id long, component long, part int, parts int, shingles binary"
    )
    # A part meets every other part, and itself when it is alone.
    other = F.explode(F.expr("if(parts = 1, array(0), filter(sequence(0, parts - 1), i -> i <> part))"))
    pairs = sets.withColumn("other", other).select(
        "doc_id", "shingles", "component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")
    )
    links = map_groups(pairs, ["component", "p", "q"], _links(threshold), "a long, b long")
    found = connected_components(links).select(F.col("node").alias("rep"), "component")
    component = F.coalesce("component", "rep", "doc_id")
    return members.join(found, "rep", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at similarity 0.85."""
    return near_duplicates(read(spark, base_dir, "documents", "doc_id", "text"), 0.85)
