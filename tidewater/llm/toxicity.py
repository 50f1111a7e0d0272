"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other, and each later model also
sees the probabilities of the earlier ones. For training, those probabilities
come from models that have not seen the row (out of fold), so the later
models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import Words, chunks, mix, range_hashes
from tidewater.llm.store import read

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
TRAINING_ROWS = 12_000
FEATURES = 512
FOLDS = 3
ROWS_AT_ONCE = 1_000


def features(words: Words) -> Iterator[np.ndarray]:
    """Feature numbers for every word: of the word itself, then of its first bytes.

    The first bytes let a model know a stem by any of its endings. A word too
    short for a prefix repeats the feature of the whole word.
    """
    whole = words.hashes % np.uint64(BUCKETS)
    yield whole
    for size in PREFIXES:
        long = words.ends - words.starts > size
        start = np.where(long, range_hashes(words.sums, words.starts, np.where(long, words.starts + size, words.ends)), 0)
        yield np.where(long, mix(start + np.uint64(size)) % np.uint64(BUCKETS), whole)


@dataclass
class Link:
    """One category's model: a weight for each chosen feature and earlier category."""

    name: str
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = np.hstack([present, earlier]) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(present: np.ndarray, earlier: np.ndarray, y: np.ndarray, rows: np.ndarray, penalty: float = 1.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression over some ``rows`` with a squared penalty, by Newton steps.

    The sums of each step are built over blocks of rows, so the driver never
    holds the features as floating-point numbers.
    """
    w = np.zeros(present.shape[1] + earlier.shape[1] + 1)
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        hessian, gradient = np.diag(ridge), ridge * w
        for at in range(0, len(rows), ROWS_AT_ONCE):
            block = rows[at : at + ROWS_AT_ONCE]
            x = np.hstack([present[block], earlier[block], np.ones((len(block), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            gradient += x.T @ (p - y[block])
            hessian += (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def _present(found: Sequence[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(found), len(buckets)), np.uint8)
    for row, mine in zip(out, found, strict=True):
        row[np.isin(buckets, mine)] = 1
    return out


def fit_chain(found: Sequence[np.ndarray], labels: pd.DataFrame, folds: np.ndarray, count: int = FEATURES) -> list[Link]:
    """A model for each column of ``labels``, in order; rows without that label are left out of its model."""
    chain: list[Link] = []
    earlier = np.zeros((len(found), 0))
    for name in labels:
        known = labels[name].notna().to_numpy()
        y = labels[name].fillna(0).to_numpy(float)
        with_label = np.zeros((2, BUCKETS), np.int32)
        for i in np.flatnonzero(known):
            with_label[int(y[i]), found[i]] += 1
        share = [(n + 0.5) / ((known & (y == c)).sum() + 1) for c, n in enumerate(with_label)]
        # Features whose share differs most between the classes, measured in standard errors.
        pooled = (with_label[0] + with_label[1] + 1) / (known.sum() + 2)
        score = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)))
        buckets = np.sort(np.argsort(-score, kind="stable")[:count])
        del with_label, share, pooled, score
        present = _present(found, buckets)
        out_of_fold = np.zeros(len(found))
        for fold in np.unique(folds):
            link = Link(name, buckets, *_fit(present, earlier, y, np.flatnonzero(known & (folds != fold))))
            mine = np.flatnonzero(folds == fold)
            for at in range(0, len(mine), ROWS_AT_ONCE):
                block = mine[at : at + ROWS_AT_ONCE]
                out_of_fold[block] = link.probability(present[block], earlier[block])
        chain.append(Link(name, buckets, *_fit(present, earlier, y, np.flatnonzero(known))))
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return chain


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for texts in chunks(batch["text"]):
            words = Words(texts)
            every = np.stack(list(features(words)))
            out += [np.unique(every[:, a:b]).astype(np.int32).tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]
        yield batch.drop(columns="text").assign(features=out)


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_ROWS) -> list[Link]:
    """Fit the chain on at most ``rows`` labelled documents, chosen by a hash of their id."""
    marks = labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("int") for c in categories])
    marks = marks.where(F.coalesce(*categories).isNotNull()).dropDuplicates(["doc_id"])
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, " + ", ".join(f"{c} int" for c in categories) + ", features binary"
    # At most ``rows`` short rows are broadcast and come back.
    sample = texts.join(F.broadcast(marks), "doc_id").select("doc_id", *categories, "text").mapInPandas(_feature_rows, schema)
    sample = sample.toPandas().sort_values("doc_id", ignore_index=True)
    found = [np.frombuffer(x, np.int32) for x in sample["features"]]
    return fit_chain(found, sample[list(categories)], np.arange(len(found)) % FOLDS)


def score(documents: DataFrame, chain: list[Link]) -> DataFrame:
    """Add a probability ``p_<category>`` for each link of the chain; all other columns stay.

    Null texts count as empty. Rows are treated one by one, so repeated rows
    stay. Existing columns named like an added one are replaced.
    """
    buckets = np.unique(np.concatenate([link.buckets for link in chain]))

    def probabilities(texts: list[str]) -> np.ndarray:
        slot = np.full(BUCKETS, -1, np.int32)
        slot[buckets] = np.arange(len(buckets))
        words = Words(texts)
        present = np.zeros((len(texts), len(buckets)))
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        for found in features(words):
            at = slot[found]
            present[owner[at >= 0], at[at >= 0]] = 1
        earlier = np.zeros((len(texts), 0))
        for link in chain:
            p = link.probability(present[:, np.searchsorted(buckets, link.buckets)], earlier)
            earlier = np.hstack([earlier, p[:, None]])
        return earlier

    names = [f"p_{link.name}" for link in chain]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def scored(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.concatenate([np.zeros((0, len(names))), *map(probabilities, chunks(text))]), columns=names)

    out = documents.drop(*names)
    return out.withColumn("_scored", scored(F.col("text").cast("string"))).select(*out.columns, "_scored.*")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality and toxicity of every document; toxic ones have a probability over one half."""
    docs = read(spark, base_dir, "documents", "doc_id", "text")
    chain = train(docs, read(spark, base_dir, "labels", "doc_id", "quality", "toxic"), ["quality", "toxic"])
    return score(docs, chain).select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))
