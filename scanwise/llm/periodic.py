"""Runs of words that repeat with a fixed period, such as a sentence that a broken page or a
looping generator wrote again and again.

The words are recompressed: repeats of one symbol become one symbol, then chosen neighbours
become one, in turns, until a single symbol is left. Equal stretches get equal symbols wherever
they stand, so that how far two places agree is found by climbing up and down some levels
instead of comparing words. A run of period q with at least four periods covers four places in
a row of the grid 0, q, 2q, ...; these candidates are extended to both sides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scanwise.llm.common import list_array, map_texts, named, text_bytes
from scanwise.llm.shingles import SPACE, word_spans

GRID = 1 << 21  # places of the grid that are looked at together
LEAST_WORDS, LEAST_PERIODS = 6, 4


class Level(NamedTuple):
    """One step of the recompression: symbols, each one's parent, and each parent's first child."""

    symbols: np.ndarray
    parents: np.ndarray
    children: np.ndarray
    pairs: bool


def _parents(symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols begin a new parent, and the parents' symbols: repeats of one symbol on even
    levels; on odd ones pairs, whose first and second symbols come from two halves of all."""
    begins = np.ones(len(symbols), bool)
    if level % 2:
        second = np.random.default_rng(level).integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
        forward, back = ~second[:-1] & second[1:], second[:-1] & ~second[1:]
        begins[1:] = ~(forward if forward.sum() >= back.sum() else back)
        first = np.flatnonzero(begins)
        rest = np.where(np.diff(np.append(first, len(symbols))) == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
    else:
        begins[1:] = symbols[1:] != symbols[:-1]
        first = np.flatnonzero(begins)
        rest = np.diff(np.append(first, len(symbols)))
    return begins, np.unique(symbols[first] * (rest.max() + 1) + rest, return_inverse=True)[1]


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels from the given symbols up to a single one."""
    levels: list[Level] = []
    while len(symbols) > 1:
        begins, above = _parents(symbols, len(levels))
        children = np.append(np.flatnonzero(begins), len(symbols))
        levels.append(Level(symbols, np.cumsum(begins) - 1, children, len(levels) % 2 == 1))
        symbols = above
    return levels


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place in a on equal those from the place in b on. The places
    differ, and the last symbol occurs only once."""
    x, y, top = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for height, level in enumerate(levels):
        # Only from a parent's first child can both go up; else they first pass what is left of it.
        left, right = x[open_], y[open_]
        up, beside = level.parents[left], level.parents[right]
        inside = (left != level.children[up]) | (right != level.children[beside])
        differ = inside & (level.symbols[left] != level.symbols[right])
        rest, other = level.children[up + 1] - left, level.children[beside + 1] - right
        step = np.where(inside & ~differ, np.minimum(rest, other), 0)
        ends = differ | (inside & (rest != other))
        x[open_], y[open_] = left + step, right + step
        top[open_[ends]] = height
        open_ = open_[~ends]
        x[open_], y[open_] = level.parents[x[open_]], level.parents[y[open_]]
        top[open_] = height + 1
        if not len(open_):
            break
    for height in range(int(top.max(initial=0)) - 1, -1, -1):
        level, down = levels[height], np.flatnonzero(top > height)
        up, beside = x[down], y[down]
        left, right = level.children[up], level.children[beside]
        same = level.symbols[left] == level.symbols[right]
        step = 1 if level.pairs else np.minimum(level.children[up + 1] - left, level.children[beside + 1] - right)
        x[down], y[down] = left + same * step, right + same * step
    return x - a


def _candidates(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which four places of a text's grid hold the same word. first has
    where each text begins, and the end of the last."""
    sizes = np.diff(first)
    most = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    count = (sizes[text] - 1) // period - LEAST_PERIODS + 2
    total = np.append(0, np.cumsum(count))
    start = 0
    while start < len(count):
        end = max(start + 1, int(np.searchsorted(total, total[start] + GRID, "right")) - 1)
        part = np.repeat(np.arange(start, end), count[start:end])
        q = period[part]
        at = first[text[part]] + (np.arange(total[start], total[end]) - total[part]) * q
        for i in range(1, LEAST_PERIODS):
            same = words[at + (i - 1) * q] == words[at + i * q]
            at, q = at[same], q[same]
        yield at, q
        start = end


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period. words are numbers; first has
    where each text begins, and the end of the last."""
    at, period = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *_candidates(words, first)))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Only texts with candidates are recompressed, each between marks that occur nowhere else.
    text = np.searchsorted(first, at, "right") - 1
    texts, place = np.unique(text, return_inverse=True)
    sizes = first[texts + 1] - first[texts]
    begins = np.cumsum(sizes + 1) - sizes
    symbols = np.arange(sizes.sum() + len(texts) + 1) + words.max() + 1
    inside = np.repeat(begins - first[texts], sizes)
    source = np.repeat(first[texts] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    symbols[source + inside] = words[source]
    at = at + (begins - first[texts])[place]
    last = len(symbols) - 1
    end = at + period + common_length(recompress(symbols), at, at + period)
    start = at - common_length(recompress(symbols[::-1]), last - (at + period - 1), last - (at - 1))
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    back = (first[texts] - begins)[place]
    runs = np.unique(np.stack([start + back, end + back, period], 1)[long], axis=0)
    # A run is found with its period and multiples of it; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    starts, stops = word_spans(data, offsets)
    ends = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    letters = pa.py_buffer(data[~SPACE[data]])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), letters)
    first = np.searchsorted(starts, offsets)
    runs = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), first)
    start, end, period = runs.T
    repeated = np.zeros(len(starts) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated[:-1]) == 0
    counts = np.diff(np.append(0, np.cumsum(kept))[first])
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), words.filter(pa.array(kept)))
    text = np.searchsorted(first, start, "right") - 1
    fields = [pa.array(x, pa.int32()) for x in (start - first[text], end - start, period)]
    found = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, found), pc.binary_join(lists, " ")]


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Two columns: `row`, a struct of the kept columns (by default all), and `made`, a struct of
    runs (start, length and period, in words, by start, then period) and text, the words left
    when each run keeps only its first period, joined by single spaces.

    A run is a stretch of at least six words and four periods in which words one period apart are
    equal, as long as it gets; its period is the smallest that fits. Words are parted by ASCII
    white space and compared as they are. A null or empty text has no runs and an empty text."""
    found = T.StructType.fromDDL("runs array<struct<start:int,length:int,period:int>>, text string")
    return map_texts(docs, named(text_col), _collapse, found, keep or docs.columns)
