"""Word shingles of texts as numbers, hashed for many texts at once on numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE = 0x5851F42D4C957F2D
_WORD_FACTORS = [0xD1342543DE82EF95, 0xAF251AF3B0F025B5, 0xF1357AEA2E62A9C5, 0xBB67AE8584CAA73B, 0xA0761D6478BD642F]
#: Lower-cased bytes, with 0 for the characters between words.
_BYTES = np.arange(1, 257, dtype=np.uint64)
_BYTES[ord("A") + 0 : ord("Z") + 1] += np.uint64(32)
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to a number of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base % 2**64))
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Shingler:
    """Distinct shingles of ``width`` words, as 64-bit hashes.

    Words are what blanks, tabs and line breaks separate, with A-Z in lower
    case. A text with fewer words has its whole sequence as one shingle, and a
    text without words has none.
    """

    def __init__(self, width: int = 5, at_once: int = 1_000_000):
        self.width, self.at_once = width, at_once
        self.up = self.down = np.ones(1, np.uint64)

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin in the bytes, and their hashes."""
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BYTE_BASE, len(data)), _powers(pow(_BYTE_BASE, -1, 2**64), len(data))
        values = _BYTES[data]
        inside = np.r_[False, values != 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            return edges, np.empty(0, np.uint64)
        # A sum over byte times power of its place, moved to place 0, is the same wherever the word stands.
        sums = np.add.reduceat(np.r_[values * self.up[: len(values)], np.uint64(0)], edges)[::2]
        return edges[::2], mixed(sums * self.down[edges[::2]])

    def _some(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        places, words = self._words(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
        first = np.searchsorted(places, begins)
        padded = np.r_[words, np.zeros(self.width, np.uint64)]
        shingles = np.zeros(len(words), np.uint64)
        for i in range(self.width):
            shingles += padded[i : i + len(words)] * np.uint64(_WORD_FACTORS[i % 5]) + np.uint64(i * i)
        shingles = mixed(shingles)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= self.width:
                own = np.sort(shingles[a : b - self.width + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif b > a:
                whole = sum(int(w) * f for w, f in zip(words[a:b], _WORD_FACTORS, strict=False)) + b - a
                yield mixed(np.array([whole % 2**64], np.uint64))
            else:
                yield np.empty(0, np.uint64)

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text in UTF-8."""
        begin = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= self.at_once or end == len(texts):
                yield from self._some(texts[begin:end])
                begin, size = end, 0
