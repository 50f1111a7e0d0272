"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes, so wherever a token of each ends, the
two id lists can be cut. The cuts are the keys that two dictionaries, from the
end of a token to its place in the list, have in common. How often two ids end
together in the whole corpus tells which token of one vocabulary stands for
which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import chunks
from tidewater.llm.store import keep, read

# How byte-level vocabularies of this kind split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
KEPT_UNITS = 300_000


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both lists have a token that ends there: the number of tokens up to each cut, in A and in B."""
    place_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    place_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    cuts = sorted(place_a.keys() & place_b.keys())
    return tuple(np.fromiter(map(place.__getitem__, cuts), np.int64, len(cuts)) for place in (place_a, place_b))


def byte_level_entries(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes that each entry of a byte-level vocabulary stands for.

    Such vocabularies write printable Latin-1 bytes as they are and the other
    bytes as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {i: bytes([byte[c] for c in entry]) for entry, i in vocabulary.items()}


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a SentencePiece model (B).

    No token of either crosses from one character to a single space after it
    if neither that character nor the next one is white space. Texts are cut there, and the alignment of each
    unit is remembered.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"] if x["special"]}
        entries = {e: i for e, i in content["model"]["vocab"].items() if e not in special}
        merged = [entries["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("only vocabularies numbered in the order of their merges are supported")
        found = byte_level_entries(entries)
        self.tokens_a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={b: i for i, b in found.items()}, special_tokens={})
        self.tokens_b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        if self.tokens_b.normalize("  a  b ") != SPACE * 3 + "a" + SPACE * 2 + "b" + SPACE or self.tokens_b.piece_to_id("<0x00>") == self.tokens_b.unk_id():
            raise ValueError("only models with byte fallback and without text normalisation are supported")
        pieces = [self.tokens_b.id_to_piece(i) for i in range(self.tokens_b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("only models without spaces inside or after a word are supported")
        self.size_b = len(pieces)
        self.lengths = [
            np.array([len(found.get(i, b"")) for i in range(max(found) + 1)]),
            np.array([1 if self.tokens_b.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)]),
        ]
        numbers = [str(i) for i in range(max(map(len, self.lengths)))]
        self.written = {after: np.array([n + after for n in numbers], dtype=object) for after in ",|;\n"}
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def units(self, text: str) -> list[str]:
        """The text in units; each stands for itself with a space before it."""
        if re.search(r" \s|\s ", text) or text[:1].isspace() or text[-1:] == " ":
            return [u[1:] for u in re.split(r"(?<=\S)(?= \S)", " " + text)]
        return text.split(" ")

    def _learn(self, units: list[str]) -> None:
        """Align new units, all in one sequence."""
        # Vocabulary B takes this character for a space, so it doesn't give it back.
        self.known.update((u, None) for u in units if SPACE in u)
        units = [u for u in units if SPACE not in u]
        if not units:
            return
        lists = [self.tokens_a.encode_ordinary(" " + u) for u in units], self.tokens_b.encode(units, num_threads=1)
        counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in lists]
        ids = [np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip(lists, counts, strict=True)]
        cuts = common_cuts(*[np.cumsum(length[i]) for length, i in zip(self.lengths, ids, strict=True)])
        # Between two cuts only the last tokens end together.
        links = (ids[0][cuts[0] - 1] * self.size_b + ids[1][cuts[1] - 1]).tobytes()
        last = np.searchsorted(cuts[0], np.cumsum(counts[0]))
        groups = self._written(ids, cuts, last).split("\n")
        edges = [0, *((last + 1) * 8).tolist()]
        self.known.update(zip(units, zip(
            *[n.tolist() for n in counts], groups, [links[i:j] for i, j in zip(edges, edges[1:], strict=False)], strict=False
        ), strict=True))

    def _written(self, ids: list[np.ndarray], cuts: tuple[np.ndarray, np.ndarray], last: np.ndarray) -> str:
        """The ids between the cuts, as in ``a1,a2|b1;a3|b2,b3``, with a line feed after the ``last`` cut of each unit."""
        out = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        before = [np.concatenate([[0], c[:-1]]) for c in cuts]
        out[np.arange(len(ids[0])) + np.repeat(before[1], cuts[0] - before[0])] = self.written[","][ids[0]]
        out[np.arange(len(ids[1])) + np.repeat(cuts[0], cuts[1] - before[1])] = self.written[","][ids[1]]
        out[cuts[0] - 1 + before[1]] = self.written["|"][ids[0][cuts[0] - 1]]
        ends = cuts[0] + cuts[1] - 1
        out[ends] = self.written[";"][ids[1][cuts[1] - 1]]
        out[ends[last]] = self.written["\n"][ids[1][cuts[1][last] - 1]]
        return "".join(out.tolist())

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text both token counts, the groups, and a number per linked pair of ids."""
        units = [self.units(t) if t else [] for t in texts]
        if len(self.known) > KEPT_UNITS:
            self.known.clear()
        self._learn(list({u for mine in units for u in mine if u not in self.known}))
        for mine in units:
            found = [self.known[u] for u in mine]
            if not found or None in found:
                yield 0, 0, "", np.zeros(0, np.int64)
            else:
                n_a, n_b, groups, links = zip(*found, strict=True)
                yield sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a Python process."""
    return Aligner(byte_file, piece_file)


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every text: doc_id, n_a, n_b, groups and links.

    ``groups`` lists the ids between two cuts, as in ``a1,a2|b1;a3|b2,b3``.
    ``links`` has an entry for each two tokens that end together: the id in A
    times the size of vocabulary B, plus the id in B. A text that is null or
    empty, or that one of the tokenizers doesn't give back byte by byte, has
    no tokens. Both tokenizers see a space before the text. Rows are treated
    one by one, so repeated rows stay. Columns other than doc_id and text are
    ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(byte_file, piece_file)
        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                ids = batch["doc_id"].iloc[at : at + len(texts)]
                at += len(texts)
                found = pd.DataFrame(list(own.align(texts)), columns=["n_a", "n_b", "groups", "links"])
                found.insert(0, "doc_id", ids.array)
                yield found

    # As text, since null ids would turn the others into floating-point numbers.
    docs = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    out = docs.mapInPandas(run, "doc_id string, n_a long, n_b long, groups string, links array<long>")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often each pair of ids is linked, and whether no other pair with that B id is linked more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("link").alias("n"))
    best = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(best, F.col("link") % size_b == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add n_best (links to a B id's most frequent partner) and count_sum (over all links)."""
    # Of two ids linked anywhere, one ends in all bytes of the other, so there are no more
    # different links than the entries of both vocabularies have bytes: under a million.
    table = link_counts(aligned, size_b).orderBy("link").toPandas()
    numbers, counts, best = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)

    @F.pandas_udf("n_best long, count_sum long")
    def totals(links: pd.Series) -> pd.DataFrame:
        sizes = np.array([len(x) for x in links], np.int64)
        at = np.searchsorted(numbers, np.concatenate([np.zeros(0, np.int64), *links]))
        edges = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, counts)]
        return pd.DataFrame({name: s[edges[1:]] - s[edges[:-1]] for name, s in zip(("n_best", "count_sum"), sums, strict=True)})

    return aligned.withColumn("_totals", totals("links")).select(*aligned.columns, "_totals.*")


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    n_links = F.size("links").cast("long")
    aligned = align_tokens(read(spark, base_dir, "documents", "doc_id", "text"), *files).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    )
    out = with_link_counts(keep(aligned, "alignments"), aligner(*files).size_b)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
