"""SentencePiece encoding and decoding of whole texts.

The tokens of a merge-type model are found without running its merges over
the text. An Aho-Corasick automaton gives the longest piece at every position;
the encoder takes it if it can stand next to the piece before, otherwise a
shorter one, and steps back when none fits, marking the position as failed so
that it is never tried again. Two pieces can stand side by side if undoing
their merges, latest first, meets no pair across the border that the model
would have merged earlier. A sequence in which all neighbours fit is exactly
what the merges give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import chunks
from tidewater.llm.store import read

SPACE = "▁"
KEPT_UNITS = 300_000
AHEAD = 4


@dataclass(frozen=True)
class Pieces:
    """The pieces of a merge-type model by id, their scores, and the ids of the 256 bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    ordinary: tuple[bool, ...]


def load_pieces(model_file: str) -> Pieces:
    """Read a merge-type model that has byte fallback and leaves text as it is but for spaces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize("  a  b ") != SPACE * 3 + "a" + SPACE * 2 + "b" + SPACE or model.piece_to_id("<0x00>") == model.unk_id():
        raise ValueError("only models with byte fallback and without text normalisation are supported")
    ids = range(model.get_piece_size())
    return Pieces(
        tuple(model.id_to_piece(i) for i in ids),
        tuple(model.get_score(i) for i in ids),
        tuple(not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids),
    )


class Encoder:
    """Encodes and decodes with one model; remembers the units it has seen.

    Pieces are handled by number: their id, or a higher number for single
    characters without a piece. ``other`` stands for all characters that occur
    in no piece.
    """

    def __init__(self, model: Pieces):
        self.text = list(model.pieces)
        self.id = {p: i for i, p in enumerate(model.pieces) if model.ordinary[i]}
        order = sorted(self.id.values(), key=lambda i: -model.scores[i])
        self.rank = {model.pieces[i]: r for r, i in enumerate(order)}
        byte_ids = {f"<0x{b:02X}>": b for b in range(256)}
        self.byte_id = {byte_ids[p]: i for i, p in enumerate(model.pieces) if p in byte_ids and not model.ordinary[i]}
        self.raw = [p.replace(SPACE, " ").encode() for p in model.pieces]
        for byte, i in self.byte_id.items():
            self.raw[i] = bytes([byte])
        self.halves: dict[str, tuple[str, str]] = {}
        whole = [piece for piece in self.id if self._merges_to_itself(piece)]
        self.names = [*self.text, *sorted({c for p in self.id for c in p} - self.id.keys())]
        self.other = len(self.names)
        number = self.id | {c: i for i, c in enumerate(self.names) if i >= len(self.text)}
        self.size = [*map(len, self.names), 1]
        # The next shorter piece that starts the same; none after a single character.
        self.shorter = [-1] * (self.other + 1)
        self.automaton = ahocorasick.Automaton()
        for piece in [*whole, *self.names[len(self.text) :]]:
            self.automaton.add_word(piece, number[piece])
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[number[piece]] = next((number[x] for x in starts if x in self.halves or len(x) == 1), -1)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.id))
        # Merges never cross from a word into the spaces after it unless a piece does.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id)
        self.units = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}]*", re.DOTALL)
        self.pairs: dict[int, bool] = {}
        # Only the ids of a unit are kept: every Python process holds very many units for as long as it lives.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merges_to_itself(self, piece: str) -> bool:
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.rank):
                return False
            at = ranks.index(best)
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave a border between two neighbouring pieces."""
        if len(self.pairs) > KEPT_UNITS:
            self.pairs.clear()
        stays = self.other in (left, right) or self._border_stays(self.names[left], self.names[right])
        self.pairs[left << 32 | right] = stays
        return stays

    def _border_stays(self, left: str, right: str) -> bool:
        rank, halves, limit = self.rank, self.halves, len(self.rank) + 1
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            when_left = rank[left] if left in halves else -1
            when_right = rank[right] if right in halves else -1
            if when_left < 0 and when_right < 0:
                return True
            # Equal merges run from left to right, so the right one came last.
            if when_left > when_right:
                limit, left = when_left, halves[left][1]
            else:
                limit, right = when_right + 1, halves[right][0]

    def _find_longest(self, unit: str, at: int, longest: list[int]) -> None:
        """Fill in the longest piece at a position and where one longest piece after the other leads from there.

        It looks no further than some pieces ahead, so long units take no longer by the character.
        """
        first, seen = at, unit[at : at + AHEAD * self.longest]
        sure = len(unit) if first + len(seen) == len(unit) else first + len(seen) - self.longest
        sizes = self.size
        for end, piece in self.automaton.iter_long(seen):
            start = first + end - sizes[piece] + 1
            if start > sure:
                return
            if start > at:
                longest[at:start] = [self.other] * (start - at)
            if longest[start] >= 0:
                return
            longest[start] = piece
            at = first + end + 1
        if sure > at:
            longest[at:sure] = [self.other] * (sure - at)

    def split(self, unit: str) -> list[int]:
        """The pieces of a unit; characters that are no piece stand alone."""
        pairs, sizes, shorter = self.pairs, self.size, self.shorter
        longest, last = [-1] * len(unit), len(unit)
        self._find_longest(unit, 0, longest)
        failed: set[int] = set()
        out: list[int] = []
        at, piece = 0, longest[0]
        while True:
            while piece >= 0:
                if at + sizes[piece] not in failed:
                    if not out:
                        break
                    fits = pairs.get(out[-1] << 32 | piece)
                    if self.fits(out[-1], piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                at += sizes[piece]
                if at == last:
                    return out
                if longest[at] < 0:
                    self._find_longest(unit, at, longest)
                piece = longest[at]
            else:
                failed.add(at)
                piece = out.pop()
                at -= sizes[piece]
                piece = shorter[piece]

    def _unit(self, unit: str) -> bytes:
        pieces = self.split(unit)
        if max(pieces) < len(self.text):
            return array("i", pieces).tobytes()
        ids, at = [], 0
        for piece in pieces:
            ids += [piece] if piece < len(self.text) else [self.byte_id[b] for b in unit[at].encode()]
            at += self.size[piece]
        return array("i", ids).tobytes()

    def round_trip(self, text: str) -> tuple[np.ndarray, str]:
        """Token ids of a text, and the text that these ids decode to."""
        if not text:
            return np.zeros(0, np.int32), ""
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        if len(self.known) > KEPT_UNITS:
            # Units still in use come back from the older ones; the rest is forgotten next time.
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        for unit in set(units).difference(known):
            known[unit] = older.get(unit) or self._unit(unit)
        ids = np.frombuffer(b"".join([known[u] for u in units]), np.int32)
        return ids, b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def encoder(model: Pieces) -> Encoder:
    """One encoder for all tasks of a Python process."""
    return Encoder(model)


def encode_and_decode(documents: DataFrame, model: Pieces) -> DataFrame:
    """Add the ids of each text and what they decode to: doc_id, token_ids, decoded.

    Null counts as empty and has no tokens. Rows are treated one by one, so
    repeated rows stay, and columns other than doc_id and text are ignored.
    Texts keep their white space; only the character U+2581, which the model
    uses for spaces, comes back as a space.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(model)
        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                ids = batch["doc_id"].iloc[at : at + len(texts)]
                at += len(texts)
                found = [coder.round_trip(t) for t in texts]
                yield pd.DataFrame({"doc_id": ids.array, "token_ids": [x[0] for x in found], "decoded": [x[1] for x in found]})

    # As text, since null ids would turn the others into floating-point numbers.
    docs = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    out = docs.mapInPandas(run, "doc_id string, token_ids array<int>, decoded string")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def default_model() -> Pieces:
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = encode_and_decode(read(spark, base_dir, "documents", "doc_id", "text"), default_model())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
