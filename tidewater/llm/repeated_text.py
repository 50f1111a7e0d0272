"""Removal of repeated text: byte strings of a threshold length that occur twice.

This is a radix sort of all suffixes that stops at the threshold, most
significant digit first: suffixes that are alone in their group are dropped
after every pass, and groups that are left after the last one are exactly the
repeated windows. One row per suffix would be many times the corpus, so the
first passes handle runs of neighbouring suffixes at once:

1. The first digit of a suffix is the smallest hashed gram of its window.
   Equal windows share it, and about 85 neighbours have it in common; they are
   a run. Runs whose digit occurs once hold no repeated window.
2. The second digit is the whole text of the run. Runs with equal text repeat
   in full and need no further pass.
3. The last digit is the window itself. Only runs on the edge of a repeated
   passage get here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import map_whole_groups
from tidewater.llm.hashing import chunks, mix, prefix_sums, range_hashes
from tidewater.llm.store import keep, read

THRESHOLD = 200
GRAM = 32
RUNS_AT_ONCE = 5_000
_PLACE = np.uint64((1 << 24) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(parts: list[bytes], threshold: int, gram: int) -> pd.DataFrame:
    """Runs of neighbouring windows with the same digit: text number, first window, count, digit, hash of the run."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    names = ["text", "start", "n", "digit", "run"]
    if len(data) < threshold:
        return pd.DataFrame(columns=names, dtype="int64")
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = range_hashes(sums, at, at + gram)
    # The low bits tell where the smallest gram stands, so a gram that repeats starts a new run.
    least = _least((hashes & ~_PLACE) | (at.astype(np.uint64) & _PLACE), threshold - gram + 1)
    ends = np.cumsum([len(p) for p in parts])
    first = np.arange(len(least))
    text = np.searchsorted(ends, first, side="right")
    inside = first + threshold <= ends[text]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    n = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
    place = start + ((least[start] & _PLACE) - start.astype(np.uint64) & _PLACE).astype(np.int64)
    run = mix(range_hashes(sums, start, start + n - 1 + threshold) + n.astype(np.uint64))
    begins = ends - [len(p) for p in parts]
    own = text[start]
    return pd.DataFrame(
        dict(zip(names, (own, start - begins[own], n, hashes[place].view(np.int64), run.view(np.int64)), strict=True))
    )


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _intervals(marked: np.ndarray, length: int) -> bytes:
    """Start and end of the stretches covered by windows of ``length`` that begin at marked places."""
    starts = np.flatnonzero(marked)
    if not len(starts):
        return b""
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    first = np.concatenate([starts[:1], starts[cut]])
    last = np.concatenate([starts[cut - 1], starts[-1:]]) + length
    return np.stack([first, last], axis=1).astype(np.int64).tobytes()


def repeated_text(documents: DataFrame, threshold: int = THRESHOLD, gram: int = GRAM, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Cut every byte that a ``threshold``-byte string covers which also starts elsewhere.

    Columns: doc_id, n_bytes, removed (start and end of the removed stretches,
    as pairs of 64-bit numbers) and kept (the remaining bytes). Strings are
    taken from the UTF-8 bytes, never across documents, overlaps and the same
    document included, and are judged on the input. Null counts as empty.
    Repeated rows of one doc_id with one text don't count as repeats of each
    other. Rows without a doc_id and
    columns other than doc_id and text are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                ids = batch["doc_id"].to_numpy()[at : at + len(texts)]
                at += len(texts)
                runs = find_runs([_bytes(t) for t in texts], threshold, gram)
                yield runs.assign(doc_id=ids[runs["text"].to_numpy(int)])[["doc_id", "start", "n", "digit", "run"]]

    runs = keep(docs.mapInPandas(runs_of, "doc_id long, start int, n int, digit long, run long"), "runs")
    # Equal runs shrink to one row before the shuffle. Repeated rows of a document have one place, so they are one copy.
    place = F.struct("doc_id", "start", "n")
    texts = runs.groupBy("digit", "run").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    copies = F.when(F.col("one") == F.col("other"), 1).otherwise(2).cast("long")
    texts = keep(texts.select("digit", "run", "one", copies.alias("copies")), "runs")
    # Runs that stand alone but share their digit with others go on to the last pass, with those others.
    shared = texts.groupBy("digit").agg(F.count("run").alias("texts"), F.min("copies").alias("least")).where("texts > 1 and least = 1")
    open_runs = texts.join(shared.select("digit", "texts"), "digit")
    wanted = open_runs.groupBy("one.doc_id").agg(
        F.collect_list(F.struct("digit", "run", "copies", "texts", "one.start", "one.n")).alias("runs")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["runs"], strict=True):
                data = _bytes(text)
                for r in found:
                    out.append((r["digit"], r["run"], r["copies"], r["texts"], data[r["start"] : r["start"] + r["n"] - 1 + threshold]))
            yield pd.DataFrame(out, columns=["digit", "run", "copies", "texts", "data"])

    passages = keep(
        docs.join(wanted, "doc_id").mapInPandas(cut, "digit long, run long, copies long, texts long, data binary"), "run-texts"
    )

    def windows(runs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of all runs, and the number of windows of each run."""
        sizes = runs.map(len).to_numpy()
        counts = sizes - threshold + 1
        shift = np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts)
        first = np.repeat(shift, counts) + np.arange(counts.sum())
        return range_hashes(prefix_sums(np.frombuffer(b"".join(runs), np.uint8)), first, first + threshold), counts

    def last_pass(group: pd.DataFrame) -> pd.DataFrame:
        # Equal windows have equal digits, so many digits can be counted together.
        group = group.drop_duplicates(["digit", "run"])
        hashes, counts = windows(group["data"])
        _, at, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        marks = np.split(seen[at] > 1, np.cumsum(counts)[:-1])
        out = group[["digit", "run"]].assign(covered=[_intervals(m, threshold) for m in marks])
        return out[(group["copies"] == 1) & (out["covered"] != b"")]

    few = map_whole_groups(passages.where(F.col("texts") <= runs_at_once), ["digit"], last_pass, "digit long, run long, covered binary")

    # A digit with very many different runs is not gathered: its windows are counted one by one.
    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, counts = windows(batch["data"])
                rows = batch[["digit", "run"]].iloc[np.repeat(np.arange(len(batch)), counts)]
                at = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield rows.assign(at=at, win=found.view(np.int64))

    each = passages.where(F.col("texts") > runs_at_once).dropDuplicates(["digit", "run"])
    each = each.mapInPandas(single, "digit long, run long, at int, win long")
    twice = each.groupBy("digit", "win").agg(F.count("win").alias("seen")).where("seen > 1").select("digit", "win")
    places = each.join(twice, ["digit", "win"]).groupBy("digit", "run").agg(F.collect_list("at").alias("places"))

    @F.pandas_udf("binary")
    def stretches(places: pd.Series) -> pd.Series:
        return places.map(lambda p: _intervals(np.bincount(p) > 0, threshold))

    many = places.select("digit", "run", stretches("places").alias("covered"))
    covered = few.unionByName(many)
    full = texts.where("copies > 1").select("digit", "run", F.lit(None).cast("binary").alias("covered"))
    edges = covered.join(full, ["digit", "run"], "left_anti")
    spans = runs.join(full.unionByName(edges), ["digit", "run"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "covered")).alias("found")
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
                data = _bytes(text)
                marks = np.zeros(len(data) + 1, np.int32)
                for r in found if found is not None else ():
                    if r["covered"] is None:
                        pairs = np.array([[r["start"], r["start"] + r["n"] - 1 + threshold]])
                    else:
                        pairs = np.frombuffer(r["covered"], np.int64).reshape(-1, 2) + r["start"]
                    np.add.at(marks, pairs[:, 0], 1)
                    np.add.at(marks, pairs[:, 1], -1)
                gone = np.cumsum(marks[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(edges) else data
                out.append((doc, len(data), edges.astype(np.int64).tobytes(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(spans, "doc_id", "left").mapInPandas(remove, "doc_id long, n_bytes long, removed binary, kept binary")


def cut_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much repeated text of 200 bytes or more each document loses, with a digest of the rest."""
    found = repeated_text(read(spark, base_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        (F.length("removed") / 16).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
