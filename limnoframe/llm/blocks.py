"""Whole texts as flat arrays, so that words and character windows of many
texts are found and hashed by vectorised passes instead of a loop per word."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK_CHARS = 1 << 20
SEPARATOR = 32
TEXT_END = 10

_BASE = 0x9E3779B97F4A7C15
_WORD64 = 1 << 64
#: Code points from here on are all ideographs or private: letters without case.
_TABLE = 0x20000


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: lower case, is a letter, is a letter or digit."""
    lower = np.arange(_TABLE, dtype=np.uint32)
    letter, word = np.zeros(_TABLE, bool), np.zeros(_TABLE, bool)
    for i in range(_TABLE):
        c = chr(i)
        letter[i], word[i] = c.isalpha(), c.isalnum()
        if c.isupper() and len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return lower, letter, word


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_CHARS)
        with np.errstate(over="ignore"):
            _powers[:] = [np.multiply.accumulate(
                np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                for base in (_BASE, pow(_BASE, -1, _WORD64))]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Rolling:
    """Hashes of any windows of one array of code points."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """One hash per start position of a window of ``size`` code points."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:size + n] - self._sums[:n]) * self._inverse[:n])


class Block:
    """Some consecutive texts: ``codes`` holds their code points in lower case,
    everything but word characters as a space, a line feed after each text and
    before the first. ``start`` and ``end`` bound the words, ``first`` has each
    text's first word (and the word count at the end)."""

    def __init__(self, texts: list[str | None], letters_only: bool = False):
        texts = [t or "" for t in texts]
        raw = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        lower, letter, word = _tables()
        known = np.minimum(raw, _TABLE - 1)
        is_word = (letter if letters_only else word)[known]
        codes = lower[known]
        if len(raw) and raw.max() >= _TABLE:
            far = raw >= _TABLE
            codes[far], is_word[far] = raw[far], True
        codes[~is_word] = SEPARATOR
        self.text_start = np.cumsum([1] + [len(t) + 1 for t in texts])
        codes[self.text_start - 1] = TEXT_END
        edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        self.codes, self.is_word = codes, is_word
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.n = len(texts)
        self.rolling = Rolling(codes)

    def words(self) -> np.ndarray:
        return self.rolling.spans(self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.first))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct runs of ``size`` words per text, as sorted (text, hash)
        arrays. A text of fewer words has one run of all its words, a text
        without words none."""
        words, text = self.words(), self.text_of_word()
        count = np.diff(self.first)
        length = np.minimum(count, size)[text]
        left = self.first[1:][text] - np.arange(len(words))
        out = np.zeros(len(words), np.uint64)
        for j in range(size):
            there = np.flatnonzero((length > j) & (left >= length))
            out[there] = mix(out[there] * np.uint64(_BASE) + words[there + j] + np.uint64(j + 1))
        keep = left >= length
        text, out = text[keep], out[keep]
        order = np.lexsort((out, text))
        text, out = text[order], out[order]
        new = np.ones(len(out), bool)
        new[1:] = (text[1:] != text[:-1]) | (out[1:] != out[:-1])
        return text[new], out[new]


def ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``start[i] .. start[i] + count[i] - 1`` for every i, with that i beside."""
    owner = np.repeat(np.arange(len(start)), count)
    return start[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner], owner


def slices(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive texts of about ``chars`` characters; a longer text
    stands alone."""
    low = size = 0
    for i, t in enumerate(texts):
        more = len(t or "") + 1
        if size and size + more > chars:
            yield low, i
            low, size = i, 0
        size += more
    if low < len(texts):
        yield low, len(texts)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return x.view(np.int64)


assert sys.byteorder == "little"
