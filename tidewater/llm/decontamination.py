"""Benchmark items inside documents.

A document is read through windows as long as each benchmark item. A window's
SimHash fingerprint goes to a multi-index Hamming search: fingerprints within
the radius differ in at most two bits in one of eight bytes, so tables of the
near values of every byte return all of them. The exact similarity of the
weighted shingles decides. No window is more similar to an item than the share
of its shingles that the benchmark has at all, so only windows with enough of
those are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import Words, chunks
from tidewater.llm.store import read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ITEMS_AT_ONCE = 20_000
# Fingerprints of 64 bits in 8 bytes: up to 23 differing bits leave a byte with at most 2.
RADIUS = 23
BLOCKS = 8
WINDOWS_AT_ONCE = 1 << 14

_NEAR_BYTES = np.array([[bin(a ^ b).count("1") <= RADIUS // BLOCKS for a in range(256)] for b in range(256)])


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each window of ``size`` shingles, as 8 bytes; repeated shingles weigh more."""
    bits = np.unpackbits(shingles[:, None].view(np.uint8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, repeats counted."""
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(at[: len(a)], minlength=len(both))
    right = np.bincount(at[len(a) :], minlength=len(both))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """Fingerprint tables of some benchmark items, by shingle size and length."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.classes: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        self.shared: dict[int, np.ndarray] = {}
        for texts in chunks(t for _, t in items):
            words = Words(texts)
            every = {k: words.shingles(k) for k in range(1, SHINGLE_WORDS + 1)}
            for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=False):
                if b > a:
                    k = min(SHINGLE_WORDS, int(b - a))
                    self.classes.setdefault((k, int(b - a)), []).append((item, every[k][a : b - k + 1]))
            items = items[len(texts) :]
        self.tables = {}
        for (k, length), found in self.classes.items():
            prints = np.concatenate([fingerprints(s, np.zeros(1, int), len(s)) for _, s in found])
            self.tables[k, length] = prints, _NEAR_BYTES[prints].transpose(1, 2, 0)
        for k in {k for k, _ in self.classes}:
            self.shared[k] = np.unique(np.concatenate([s for (j, _), f in self.classes.items() if j == k for _, s in f]))

    def search(self, shingles: np.ndarray, hits: np.ndarray, k: int, threshold: float) -> Iterator[tuple[int, float, int, int]]:
        """Item, similarity, first word and length of the windows of one text that reach the threshold."""
        seen = np.zeros(len(shingles) + 1, np.int64)
        seen[hits + 1] = 1
        seen = np.cumsum(seen)
        for (size, length), found in self.classes.items():
            if size != k:
                continue
            count = min(length - k + 1, len(shingles))
            starts = np.flatnonzero(seen[count:] - seen[:-count] >= threshold * count)
            if not len(starts):
                continue
            gaps = np.flatnonzero(np.diff(starts) > count) + 1
            prints, near = self.tables[size, length]
            for run in np.split(starts, gaps):
                for at in range(0, len(run), WINDOWS_AT_ONCE):
                    some = run[at : at + WINDOWS_AT_ONCE]
                    low = some[0]
                    mine = fingerprints(shingles[low : some[-1] + count], some - low, count)
                    alike = near[0][mine[:, 0]]
                    for byte in range(1, BLOCKS):
                        alike = alike | near[byte][mine[:, byte]]
                    for window, item in zip(*np.nonzero(alike), strict=True):
                        if int(np.bitwise_count(mine[window] ^ prints[item]).sum()) <= RADIUS:
                            start = int(some[window])
                            value = similarity(shingles[start : start + count], found[item][1])
                            if value >= threshold:
                                yield found[item][0], value, start, count + k - 1


def _matches(index: ItemIndex, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sieves = {}
        for k, shared in index.shared.items():
            sieves[k] = np.zeros(1 << 22, bool)
            sieves[k][shared & np.uint64((1 << 22) - 1)] = True
        for batch in batches:
            ids, at, out = batch["doc_id"].tolist(), 0, []
            for texts in chunks(batch["text"]):
                words = Words(texts)
                for k, shared in index.shared.items():
                    every = words.shingles(k)
                    hits = np.flatnonzero(sieves[k][every & np.uint64((1 << 22) - 1)])
                    hits = hits[np.isin(every[hits], shared)]
                    owner = np.searchsorted(words.first, hits, side="right") - 1
                    hits = hits[hits + k <= words.first[owner + 1]] if len(hits) else hits
                    owner = np.searchsorted(words.first, hits, side="right") - 1
                    for i in np.unique(owner):
                        a, b = words.first[i], words.first[i + 1]
                        best: dict[int, tuple[float, int, int]] = {}
                        for item, value, start, size in index.search(every[a : b - k + 1], hits[owner == i] - a, k, threshold):
                            best[item] = max(best.get(item, (0.0, 0, 0)), (value, -start, size))
                        out += [(ids[at + i], item, v, -s, n) for item, (v, s, n) in best.items()]
                at += len(texts)
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return run


def benchmark_matches(documents: DataFrame, items: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Documents with a window that is like a benchmark item, one row per document and item.

    Columns: doc_id, item_id, similarity (of the best window; the earliest of
    equals), first_word (position of the window's first word) and n_words.
    Items with fewer than five words must occur as they are. Null, empty and
    blank texts match nothing. Repeated rows of a document or item give one
    row. Rows without an id
    and other columns are ignored. The benchmark may
    be of any size: its items are sent to the tasks ``ITEMS_AT_ONCE`` at a
    time, with one pass over the documents for each such part.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").toLocalIterator()
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    while part := [tuple(r) for r in islice(rows, ITEMS_AT_ONCE)]:
        found = found.unionByName(docs.mapInPandas(_matches(ItemIndex(part), threshold), schema))
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(
        read(spark, base_dir, "documents", "doc_id", "text"), read(spark, base_dir, "benchmark", "item_id", "text")
    )
