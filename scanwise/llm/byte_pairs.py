"""Byte-level BPE: texts to token ids and back.

A text is parted into pieces by the usual pattern (contractions, words, numbers, signs, white
space). Each distinct piece of a block of documents is encoded once: starting from its single
bytes, the neighbours whose joined bytes have the lowest rank are joined, until no joined
neighbours have one. Pieces of one length lose one part in every step, so they are the rows of
one array and advance together. Nothing is shuffled, and every block stands alone if an executor
is lost.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanwise.llm.common import blocks, list_array, named, text_bytes

BLOCK = 8 << 20  # bytes of text whose distinct pieces are encoded together
GROUP = 1 << 20  # ids given back to Spark at once
TOGETHER = 1 << 20  # bytes of pieces that advance together
NONE = (1 << 31) - 1  # stands for parts that can't be joined
LETTER, NUMBER, SIGN, SPACE = range(4)
#: What may follow an apostrophe to form a piece with it.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point whether it is a letter, a number, white space or another sign."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, points):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return kinds


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts begin, as byte positions. offsets are those of the texts."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), out=at[1:])
    first = np.zeros(len(points) + 3, bool)  # of a text
    first[np.searchsorted(at, offsets)] = True
    kind = np.append(_kinds()[points], [SPACE] * 3)
    last = len(points)
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last of several white spaces stands apart from them, and a space belongs to what follows.
    space = kind[:last] == SPACE
    before = np.flatnonzero(space & (kind[1 : last + 1] != SPACE) & ~first[1 : last + 1])
    starts[before] = True
    starts[before[points[before] == 0x20] + 1] = False
    # An apostrophe that begins a piece takes the letters of a contraction with it.
    quotes = np.flatnonzero(starts[:last] & (points == 0x27))
    padded = np.append(points, [0] * 3)
    for letters in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for i, letter in enumerate(letters, 1):
            fits &= (padded[quotes + i] == ord(letter)) & ~first[quotes + i]
        found = quotes[fits]
        starts[found + 1] = False
        after = found + len(letters) + 1
        starts[after[kind[after] == LETTER]] = True
    return at[np.flatnonzero(starts[:last])]


def _never_joined(ranks: dict[bytes, int]) -> np.ndarray:
    """For each two bytes whether no token holds them side by side. Pieces can be cut there,
    which keeps long ones without spaces or signs short."""
    apart = np.ones((256, 256), bool)
    for token in ranks:
        both = np.frombuffer(token, np.uint8)
        apart[both[:-1], both[1:]] = False
    return apart


class Merges:
    """Which two tokens, side by side, join to which token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        left, right, joined = np.array([h for h in halves if None not in h], np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        # The last pair is greater than any other, so that each search ends at a pair.
        self.pairs, self.joined = np.append(pairs[order], np.iinfo(np.int64).max), np.append(joined[order], NONE).astype(np.int32)
        self.of_bytes = self.find(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens joined, NONE if they can't be."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], NONE)

    def merge(self, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(which pieces, their token ids), a row for each piece. pieces has a row of bytes for each."""
        which, ids = np.arange(len(pieces)), self.bytes[pieces]
        joined = self.of_bytes[pieces[:, :-1].astype(np.int64) << 8 | pieces[:, 1:]]
        while joined.shape[1]:
            at = joined.argmin(1)  # the first pair of the lowest rank
            least = joined[np.arange(len(at)), at]
            done = least == NONE
            if done.any():
                yield which[done], ids[done]
                which, ids, joined, at, least = (x[~done] for x in (which, ids, joined, at, least))
            if not len(which):
                return
            rows = np.arange(len(at))
            ids[rows, at] = least
            ids, joined = _without(ids, at + 1), _without(joined, at)
            some = np.flatnonzero(at > 0)
            joined[some, at[some] - 1] = self.find(ids[some, at[some] - 1], least[some])
            some = np.flatnonzero(at < joined.shape[1])
            joined[some, at[some]] = self.find(least[some], ids[some, at[some] + 1])
        yield which, ids

    def encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, one after the other, and how many each has."""
        whole = np.array([self.ranks.get(p, NONE) for p in pieces.to_pylist()], np.int32)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        starts = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        sizes = np.where(whole == NONE, np.diff(starts), 0)
        found = [(np.flatnonzero(sizes == 0), whole[sizes == 0][:, None])]
        order = np.argsort(sizes, kind="stable")[len(found[0][0]) :]
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            rows = TOGETHER // sizes[same[0]] + 1 if len(same) else 1
            for some in np.split(same, range(rows, len(same), rows)):
                if len(some):
                    found += [(some[which], ids) for which, ids in self.merge(data[starts[some][:, None] + np.arange(sizes[some[0]])])]
        counts = np.zeros(len(pieces), np.int64)
        for which, ids in found:
            counts[which] = ids.shape[1]
        first = np.cumsum(counts) - counts
        every = np.zeros(counts.sum(), np.int32)
        for which, ids in found:
            every[first[which][:, None] + np.arange(ids.shape[1])] = ids
        return every, counts


def _without(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The table with one value less in each row, that in column `at`."""
    return table[np.arange(table.shape[1]) != at[:, None]].reshape(len(table), -1)


def _groups(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `size` ids, or one long text; ends are running totals."""
    start = 0
    while start < len(ends) - 1:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield start, end
        start = end


def encode_bytes(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Two columns: `row`, a struct of the kept columns (by default all), and `ids`, the text's
    token ids as an array, the same as the tiktoken library gives without special tokens. A
    null or empty text has no ids."""
    apart, merges = _never_joined(ranks), Merges(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                data, offsets = text_bytes(block.column("text"))
                starts = np.zeros(len(data) + 1, bool)
                starts[_piece_starts(data, offsets)] = True
                starts[1:-1] |= apart[data[:-1], data[1:]]
                starts = np.flatnonzero(starts[:-1])
                ends = np.append(starts, len(data)).astype(np.int32)
                pieces = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
                ids, counts = merges.encode(pieces.dictionary)
                places, ends = pieces.indices.to_numpy(), np.cumsum(counts)
                at = np.append(0, np.cumsum(counts[places]))  # where each piece's ids begin
                ends_of_text = np.searchsorted(starts, offsets)
                for a, b in _groups(at[ends_of_text], GROUP):
                    some = places[ends_of_text[a] : ends_of_text[b]]
                    lengths = counts[some]
                    first = (ends - counts)[some] - (np.cumsum(lengths) - lengths)
                    found = ids[np.repeat(first, lengths) + np.arange(lengths.sum())]
                    yield pa.record_batch([block.column("row")[a:b], list_array(found, np.diff(at[ends_of_text[a : b + 1]]), pa.int32())], names=["row", "ids"])

    source = docs.select(F.struct(*[named(c) for c in keep or docs.columns]).alias("row"), named(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, T.StructType([source.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def latin_bytes(ids: Column, texts: list[str]) -> Column:
    """The bytes, one after the other, that texts (one Latin-1 character a byte) has for each id."""
    literal = F.from_json(F.lit(json.dumps(texts)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: literal[i]), ""), "ISO-8859-1")


def decode_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their tokens, one after the other."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    return latin_bytes(ids, tokens)
