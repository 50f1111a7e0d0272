"""Vectorised 64-bit hashes of words, shingles and byte ranges.

A polynomial hash with prefix sums gives the hash of any byte range in a few
array operations, so whole texts are hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 18

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i up to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers), CHUNK_BYTES + 1)
        for value, name in ((BASE, "_powers"), (pow(BASE, -1, 1 << 64), "_inverses")):
            steps = np.full(size, value, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` reads the hash of any range."""
    power, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
    _, inverse = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def chunks(texts: Iterable[str | None], size: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts, about ``size`` characters at a time; null becomes empty.

    One text is never cut, so a chunk holds at least one text.
    """
    held: list[str] = []
    length = 0
    for text in texts:
        text = text or ""
        if held and length + len(text) > size:
            yield held
            held, length = [], 0
        held.append(text)
        length += len(text)
    if held:
        yield held


class Words:
    """The words of several texts: maximal runs without ASCII white space, A-Z lower-cased.

    ``hashes`` holds all words in order; those of text ``i`` are
    ``first[i]:first[i + 1]``. ``starts`` and ``ends`` are byte positions in
    ``data``, the UTF-8 bytes of all texts joined by line feeds.
    """

    def __init__(self, texts: list[str]):
        parts = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        space = SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([np.zeros(1, edges.dtype), edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.sums = prefix_sums(self.data)
        self.hashes = range_hashes(self.sums, self.starts, self.ends)
        offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.first = np.searchsorted(self.starts, offsets)

    def shingles(self, size: int) -> np.ndarray:
        """For each word the hash of it and the ``size - 1`` words after it, texts ignored."""
        h = self.hashes
        out = h.copy()
        for i in range(1, size):
            out[:-i] = out[:-i] * np.uint64(BASE) + h[i:] if i < len(h) else out[:-i]
        return mix(out)

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """For each text its distinct shingle hashes, sorted.

        A text with fewer than ``size`` words has its whole sequence as one
        shingle; a text without words has none.
        """
        every = self.shingles(size)
        for a, b in zip(self.first[:-1], self.first[1:], strict=True):
            if b - a >= size:
                yield np.unique(every[a : b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for x in self.hashes[a:b]:
                    whole = np.uint64((int(whole) * BASE + int(x)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
