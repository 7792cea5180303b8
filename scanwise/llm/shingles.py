"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from scanwise.llm.common import text_bytes

BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: A random number for each byte; capitals A-Z share those of their small letters.
LETTERS = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of all texts starts and stops. Words are parted by ASCII white space."""
    word = ~SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner], ends[inner - 1] = word[inner], word[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words begin."""
    starts, stops = word_spans(data, offsets)
    size = 1 << max(10, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * _powers(BASE, size)[: len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * _powers(INVERSE, size)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted set of its shingles: `width` words in a row, or all its words
    if it has fewer. Words are parted by ASCII white space, A-Z counts as a-z."""
    hashes, first = word_hashes(*text_bytes(texts))
    weights = _powers(0xD6E8FEB86659FD93, width + 2)[1:]
    count = max(0, len(hashes) - width + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(width):
        runs += hashes[i : i + count] * weights[i]
    runs = mixed(runs)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mixed((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]
