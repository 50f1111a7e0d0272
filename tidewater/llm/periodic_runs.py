"""Runs: stretches of a text in which a sequence of words repeats over and over.

A run is found from a grid: for every period p, positions so far apart that
each run of that period holds one of them. At such a position, two longest
common extensions, one forwards and one backwards, give the whole run. The
extensions come from a difference cover: only suffixes at covered positions
are sorted, any two positions reach covered ones after the same few words, and
a sparse table gives what the sorted suffixes there have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import chunks

# Any two numbers reach residues of this set modulo 13 when the same number below 13 is added to both.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])
MIN_WORDS = 6
MIN_REPEATS = 4
GRID_POINTS = 1 << 20

_covered = np.isin(np.arange(MODULUS), COVER)
_both = np.array([[[_covered[(a + k) % MODULUS] and _covered[(b + k) % MODULUS] for k in range(MODULUS)]
                   for b in range(MODULUS)] for a in range(MODULUS)])
STEPS_TO_COVER = _both.argmax(axis=2)


class CommonExtensions:
    """How many words any two suffixes of a sequence have in common.

    ``words`` are small numbers. The last one stands nowhere else, and two
    positions asked for must differ.
    """

    def __init__(self, words: np.ndarray):
        top = int(words.max()) + 1
        self.words = np.concatenate([words, top + np.arange(MODULUS)])
        blocks = np.arange(0, len(words), MODULUS)
        places = (blocks[:, None] + COVER).ravel()
        self.places = places[places < len(words)]
        levels = self._sorted_ranks(int(self.words.max()).bit_length())
        self.rank = levels[-1]
        self.table = self._sparse_table(self._neighbours(levels))

    def _sorted_ranks(self, bits: int) -> list[np.ndarray]:
        """Ranks of the covered suffixes by their first 13, 26, 52 ... words, until all differ."""
        at_once = 62 // bits
        rank = np.zeros(len(self.places), np.int64)
        for first in range(0, MODULUS, at_once):
            packed = np.zeros(len(rank), np.int64)
            for k in range(first, min(first + at_once, MODULUS)):
                packed = (packed << bits) | self.words[self.places + k]
            order = np.lexsort([packed, rank])
            rank = self._numbered(order, rank, packed)
        levels = [rank]
        step = len(COVER)
        while len(rank) and rank.max() + 1 < len(rank):
            after = np.full(len(rank), -1)
            after[:-step] = rank[step:]
            key = rank * (len(rank) + 1) + after + 1
            rank = self._numbered(np.argsort(key, kind="stable"), key)
            levels.append(rank)
            step *= 2
        return levels

    @staticmethod
    def _numbered(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each covered suffix has in common with the next one in order."""
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][a] == levels[k][b]
            shared[same] += MODULUS << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        live = np.arange(len(a))
        for k in range(MODULUS):
            live = live[self.words[self.places[a[live]] + k] == self.words[self.places[b[live]] + k]]
            shared[live] += 1
        return shared

    @staticmethod
    def _sparse_table(values: np.ndarray) -> np.ndarray:
        table = np.zeros((max(1, len(values).bit_length()), len(values)), np.int32)
        table[0] = values
        for k in range(1, len(table)):
            half = 1 << (k - 1)
            table[k, : len(values) - 2 * half + 1] = np.minimum(table[k - 1, : len(values) - 2 * half + 1], table[k - 1, half : len(values) - half + 1])
        return table

    def _covered(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same for two covered positions, from the sorted suffixes between them."""
        slots = np.cumsum(_covered) - 1
        ranks = [self.rank[x // MODULUS * len(COVER) + slots[x % MODULUS]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.table[level, low], self.table[level, high - (1 << level)])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS_TO_COVER[a % MODULUS, b % MODULUS]
        out = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        for k in range(MODULUS):
            there = live[steps[live] == k]
            out[there] = k + self._covered(a[there] + k, b[there] + k)
            live = live[steps[live] > k]
            same = self.words[a[live] + k] == self.words[b[live] + k]
            out[live[~same]] = k
            live = live[same]
        return out


def _grid(sizes: np.ndarray, starts: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to look at, a bounded number at a time.

    Words one period apart are equal at ``min_repeats - 1`` periods in a row
    or more, so positions that far apart miss no run.
    """
    periods = sizes // min_repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    apart = np.maximum(min_words, min_repeats * period) - period
    points = (sizes[text] - period - 1) // apart + 1
    block = np.cumsum(points) // GRID_POINTS
    for first, last in zip(*(np.searchsorted(block, np.unique(block), side) for side in ("left", "right")), strict=True):
        mine = np.repeat(np.arange(first, last), points[first:last])
        number = np.arange(len(mine)) - np.repeat(np.cumsum(points[first:last]) - points[first:last], points[first:last])
        yield starts[text[mine]] + number * apart[mine], period[mine]


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """The runs of several texts of numbered words: rows of text, start, length and period, sorted.

    A run can't be extended at either end, has its smallest period, at least
    ``min_words`` words and ``min_repeats`` (two or more) periods.
    """
    sizes = np.array([len(t) for t in texts])
    top = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    # A number of its own before, between and after the texts ends every comparison.
    parts = [np.array([top])]
    for i, t in enumerate(texts):
        parts += [t, np.array([top + 1 + i])]
    words = np.concatenate(parts).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    grids = []
    for at, period in _grid(sizes, starts, min_words, min_repeats):
        same = words[at] == words[at + period]
        grids.append((at[same], period[same]))
    none = np.zeros((0, 4), np.int64)
    if not sum(len(at) for at, _ in grids):
        return none
    forwards, backwards = CommonExtensions(words), CommonExtensions(words[::-1])
    found = [none]
    for at, period in grids:
        before = backwards(len(words) - at, len(words) - at - period)
        length = before + forwards(at, at + period) + period
        long = length >= np.maximum(min_words, min_repeats * period)
        begin = (at - before)[long]
        text = np.searchsorted(starts, begin, "right") - 1
        found.append(np.unique(np.stack([text, begin - starts[text], length[long], period[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch; the smallest period stands first.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    gone = np.cumsum(edges) > 0
    return b" ".join([w for w, g in zip(words, gone, strict=False) if not g]).decode("utf-8", "replace")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut to its first period.

    Columns: doc_id, n_words, starts, lengths and periods (arrays with an entry
    per run, by start and then period; starts count words from 0), collapsed
    (the words that stay, with single spaces between them). Words are what
    stands between ASCII white space. Null counts as empty, and a text without
    words has no runs. Rows are treated one by one, so repeated rows stay.
    Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
                sizes = np.cumsum([0, *map(len, words)])
                numbers, _ = pd.factorize(np.array([w for mine in words for w in mine], dtype=object))
                runs = find_runs([numbers[a:b] for a, b in zip(sizes, sizes[1:], strict=False)])
                edges = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
                mine = [runs[a:b, 1:] for a, b in zip(edges, edges[1:], strict=False)]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at : at + len(texts)].array,
                    "n_words": np.diff(sizes),
                    **{name: [r[:, i] for r in mine] for i, name in enumerate(("starts", "lengths", "periods"))},
                    "collapsed": [_collapsed(w, r) for w, r in zip(words, mine, strict=True)],
                })
                at += len(texts)

    # As text, since null ids would turn the others into floating-point numbers.
    docs = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    lists = "starts array<long>, lengths array<long>, periods array<long>"
    out = docs.mapInPandas(run, f"doc_id string, n_words long, {lists}, collapsed string")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most repeats, and digests of all runs and the collapsed text."""
    found = periodic_runs(documents).withColumn("runs", F.arrays_zip("starts", "lengths", "periods"))
    ranked = F.transform("runs", lambda r: F.struct(
        (-r["lengths"] / r["periods"]).alias("order"), r["starts"].alias("start"), r["periods"].alias("period"), r["lengths"].alias("length")
    ))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["starts"], r["lengths"], r["periods"]))
    out = found.withColumn("best", F.array_min(ranked)).withColumn("lines", F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise(""))
    return out.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
