"""Small numpy helpers that the operators run inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
_BASE = 0xA0761D6478BD642F


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.int64)
    return np.arange(ends[-1], dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def chunks(texts: Sequence[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Split a batch into runs of texts of about ``max_chars``; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (xor-shift and multiply), so that every bit depends on every bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class IntTable:
    """A fixed map from 64-bit keys to integers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2.5 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.values = np.full(self.mask + 1, -1, np.int64)
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int64)
        slot = self._slot(keys)
        while len(keys):
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] == -1]
            self.keys[slot[first]] = keys[first]
            self.values[slot[first]] = values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of ``keys`` (all at least 0), and -1 where a key is unknown."""
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], -1)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: SPACE, LETTER, NUMBER or OTHER."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[white] = SPACE
    return classes


@cache
def _lower() -> np.ndarray:
    """Every code point in lower case, where that is one code point."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


def codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower_codes(text: str) -> np.ndarray:
    return _lower()[codes(text)]


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(code: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points between each two cuts.

    It is a polynomial in an odd base; the inverse of the base undoes the word's position.
    """
    value = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value *= _powers(len(code), _BASE)
    total = np.r_[np.uint64(0), np.cumsum(value, dtype=np.uint64)]
    return mix(np.diff(total[cuts]) * _powers(len(code) + 1, pow(_BASE, -1, 1 << 64))[cuts[:-1]])


def words(texts: Sequence[str], signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the number of words of each text.

    A word is a run of letters and digits; with ``signs``, a run of other visible signs is one too.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    if not len(texts) or not ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    code = lower_codes("".join(texts))
    kind = character_classes()[code]
    kind = np.where(kind == NUMBER, LETTER, kind)
    edge = np.zeros(len(code) + 1, bool)
    edge[ends - lengths] = edge[-1] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    wanted = kind[cuts[:-1]] == LETTER
    if signs:
        wanted |= kind[cuts[:-1]] == OTHER
    hashes = word_hashes(code, cuts)[wanted]
    before = np.r_[0, np.cumsum(wanted)]
    return hashes, before[np.searchsorted(cuts, ends)] - before[np.searchsorted(cuts, ends - lengths)]
