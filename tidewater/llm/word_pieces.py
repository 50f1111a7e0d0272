"""Greedy word-piece lengths by a linear longest-match automaton.

The vocabulary is a trie with failure links. A link leads to the state that
the rest of the input continues from once the longest matching pieces are cut
off, and carries how many pieces that cut. A word's length in pieces is the
sum over the links it follows: one pass over its characters, no piece built.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import chunks
from tidewater.llm.pieces import SPACE, default_model
from tidewater.llm.store import read

START, INSIDE = 0, 1
KEPT_WORDS = 500_000


class PieceCounter:
    """Counts the longest-match pieces of words.

    ``heads`` are the pieces that start a word, ``tails`` those that continue
    one. A word that they don't cover to its end counts as unknown, length 0.
    """

    def __init__(self, heads: tuple[str, ...], tails: tuple[str, ...]):
        self.child: dict[tuple[int, str], int] = {}
        self.link: list[int] = [-1, -1]
        self.popped: list[int] = [0, 0]
        whole = {}
        for root, pieces in ((START, heads), (INSIDE, tails)):
            for piece in filter(None, pieces):
                node = root
                for c in piece:
                    node = self.child.setdefault((node, c), len(self.link))
                    if node == len(self.link):
                        self.link.append(-1)
                        self.popped.append(0)
                whole[node] = True
        below: dict[int, list[tuple[str, int]]] = {}
        for (node, c), child in self.child.items():
            below.setdefault(node, []).append((c, child))
        level = [START, INSIDE]
        while level:
            deeper = []
            for node in level:
                for c, child in below.get(node, ()):
                    deeper.append(child)
                    if child in whole:
                        self.link[child], self.popped[child] = INSIDE, 1
                    else:
                        self.link[child], self.popped[child] = self._step(self.link[node], c, self.popped[node])
            level = deeper
        self.known: dict[str, int] = {}

    def _step(self, node: int, c: str, count: int) -> tuple[int, int]:
        """Follow links until a state has ``c``; that state (-1 if none) and the pieces cut so far."""
        while node >= 0:
            found = self.child.get((node, c))
            if found is not None:
                return found, count
            count += self.popped[node]
            node = self.link[node]
        return -1, 0

    def length(self, word: str) -> int:
        node, count = START, 0
        for c in word:
            node, count = self._step(node, c, count)
            if node < 0:
                return 0
        while node != INSIDE:
            count += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 0
        return count

    def lengths(self, text: str) -> tuple[int, int, int]:
        """Words, pieces (an unknown word is one) and unknown words of a text."""
        words = Counter(text.split())
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.length(word)
        total = sum(words.values())
        unknown = sum([n for w, n in words.items() if not known[w]])
        return total, sum([n * known[w] for w, n in words.items()]) + unknown, unknown


@lru_cache(maxsize=2)
def counter(heads: tuple[str, ...], tails: tuple[str, ...]) -> PieceCounter:
    """One counter for all tasks of a Python process."""
    return PieceCounter(heads, tails)


def count_pieces(documents: DataFrame, heads: tuple[str, ...], tails: tuple[str, ...]) -> DataFrame:
    """Length of every text in greedy longest-match pieces.

    Columns: doc_id, n_words, n_tokens, n_unknown. Words are separated by
    white space; a word the vocabulary doesn't cover is one unknown token.
    Null counts as empty: all zero. Rows are treated one by one, so repeated
    rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = counter(heads, tails)
        for batch in batches:
            counts = [own.lengths(t) for texts in chunks(batch["text"]) for t in texts]
            out = pd.DataFrame(counts, columns=["n_words", "n_tokens", "n_unknown"], dtype="int64")
            yield out.assign(doc_id=batch["doc_id"].array)

    # As text, since null ids would turn the others into floating-point numbers.
    docs = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    out = docs.mapInPandas(run, "n_words long, n_tokens long, n_unknown long, doc_id string")
    return out.select(F.col("doc_id").cast("long"), "n_words", "n_tokens", "n_unknown")


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-piece lengths of all documents, with the pieces of the default model as vocabulary."""
    model = default_model()
    pieces = [p for p, ordinary in zip(model.pieces, model.ordinary, strict=True) if ordinary]
    heads = tuple(p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:])
    tails = tuple(p for p in pieces if SPACE not in p)
    return count_pieces(read(spark, base_dir, "documents", "doc_id", "text"), heads, tails)
