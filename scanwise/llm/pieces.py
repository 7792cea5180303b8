"""SentencePiece encoding that keeps each piece's place in the original text.

A text is normalised the way the model prescribes: at every position the longest prefix
known to the model's compiled character map is replaced, white space is tidied and
escaped. The normaliser records where each normalised byte came from, so every piece can
be projected back to a byte span of the original text.
"""

from __future__ import annotations

import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanwise.llm.common import list_array, map_texts, named, read_table

CACHE_WORDS = 800_000
SPACE = "▁".encode()

ENCODED = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    T.StructField("starts", T.ArrayType(T.IntegerType(), False)),
    T.StructField("ends", T.ArrayType(T.IntegerType(), False)),
    T.StructField("decoded", T.StringType()),
])


class CharacterMap:
    """Longest-prefix replacement with a compiled character map: the size of a double-array
    trie, its 32-bit units, then the replacements as zero-terminated strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]
        self.first = np.array([bool(self._step(self._root(), b)) for b in range(256)]) if size else np.zeros(256, bool)

    def _root(self) -> int:
        return self._children(0, self.units[0])

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> tuple[int, int] | None:
        node = base ^ byte
        if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
            return None
        return node, self.units[node]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Bytes covered by the longest known prefix at this place, and its replacement."""
        base, found = self._root(), None
        for i in range(at, len(text)):
            step = self._step(base, text[i])
            if step is None:
                break
            base = self._children(*step)
            if step[1] >> 8 & 1:
                value = self.units[base] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes and, for each of them and for the end, the source offset."""
        if not self.units:
            return text, np.arange(len(text) + 1, dtype=np.int32)
        source = np.frombuffer(text, np.uint8)
        out, origin, done = [], [], 0
        for at in np.flatnonzero(self.first[source] & (source & 0xC0 != 0x80)).tolist():
            if at < done or (found := self.longest(text, at)) is None:
                continue
            out += [text[done:at], found[1]]
            origin += [np.arange(done, at), np.full(len(found[1]), at)]
            done = at + found[0]
        out.append(text[done:])
        origin.append(np.arange(done, len(text) + 1))
        return b"".join(out), np.concatenate(origin).astype(np.int32)


class PieceModel:
    """A SentencePiece model that encodes texts with the source span of every piece.

    No learned piece may run on into a following word's leading space, which holds for
    models that split on white space; a text then encodes word by word, and frequent words
    are looked up instead of being encoded again. Other models encode whole texts."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.tidy, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models that attach white space to the end of a word are not supported")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        spec.name = "identity"
        self.normalised = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.by_word = self.prefix and not any(re.search("[^▁]▁", p.piece) or p.type == 4 for p in proto.pieces)
        self.lengths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.unknown = self.library.unk_id()
        self.words: dict[str, bytes] = {}

    def _normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        text, origin = self.characters.apply(text)
        if self.tidy and text:
            space = np.frombuffer(text, np.uint8) == 32
            drop = space & np.concatenate([[True], space[:-1]])
            drop[len(text.rstrip(b" ")) :] = True
            text = np.frombuffer(text, np.uint8)[~drop].tobytes()
            origin = np.concatenate([origin[:-1][~drop], origin[-1:]])
        return text, origin

    def _learn(self, words: set[str]) -> None:
        """Encode the words that were not met before, all in one call."""
        new = [word for word in words if word not in self.words]
        coded = self.normalised.encode([" " + word for word in new], num_threads=1)
        self.words.update(zip(new, (array("i", ids).tobytes() for ids in coded)))

    @staticmethod
    def _words(whole: str) -> list[str]:
        """The words, each without its leading space but with any further white space."""
        if "  " not in whole:
            return whole[1:].split(" ")
        return [word[1:] for word in re.split("(?<=[^ ])(?= )", whole)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end byte of each piece in the text. A piece made only of
        the leading space that the model adds has an empty span."""
        normal, origin = self._normalise(text.encode())
        if not normal:
            return (np.zeros(0, np.int32),) * 3
        whole = (" " if self.prefix else "") + normal.decode()
        if self.by_word and "▁" not in text:  # which would merge with a space after it
            parts, known = self._words(whole), self.words
            try:
                coded = b"".join([known[w] for w in parts])
            except KeyError:
                self._learn(set(parts))
                coded = b"".join([known[w] for w in parts])
            ids = np.frombuffer(coded, np.int32)
        else:
            ids = np.array(self.normalised.encode(whole), np.int32)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as the text it stands for
            pieces = self.normalised.encode(whole, out_type=str)
            lengths = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], lengths)
        space = np.frombuffer(normal, np.uint8) == 32
        places = np.repeat(origin[:-1], np.where(space, len(SPACE), 1))
        places = np.concatenate([np.full(len(SPACE) * self.prefix, origin[0]), places, origin[-1:]])
        edges = np.concatenate([[0], np.cumsum(lengths)])
        return ids, places[edges[:-1]], places[edges[1:]]

    def encode_texts(self, texts: pa.Array) -> list[pa.Array]:
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        end = np.array([self.library.eos_id()], np.int32)
        ids, starts, ends, counts = [], [], [], []
        for text in texts.fill_null("").to_pylist():
            found, first, last = self.encode(text)
            size = np.array([len(text.encode())], np.int32)
            ids += [found, end]
            starts += [first, size]
            ends += [last, size]
            counts.append(len(found) + 1)
        decoded = self.library.decode([x.tolist() for x in ids[::2]], num_threads=1) if counts else []
        make = lambda parts: list_array(np.concatenate([*parts, np.zeros(0, np.int32)]), np.array(counts), pa.int32())
        return [make(ids), make(starts), make(ends), pa.array(decoded, pa.string())]


@lru_cache(maxsize=2)
def loaded(model: bytes) -> PieceModel:
    """One model for each Python worker, so that words stay known from task to task."""
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every whole text encoded by the SentencePiece model, with an end id.

    Returns a struct `row` of the kept columns (all, unless named) and a struct `made`:
    ids; starts and ends, the byte span of each piece in the original UTF-8 text (the end
    id's span is empty, at the end); and decoded, what the ids decode to. A null text
    counts as empty and has only the end id. Rows are independent: repeated rows are
    encoded alike, an empty table gives an empty result."""
    return map_texts(docs, named(text_col), lambda texts: loaded(model).encode_texts(texts), ENCODED, keep or docs.columns)


def read_model(path: str) -> bytes:
    """A model file of at most some MB, read once where the job starts and sent to tasks."""
    with open(path, "rb") as file:
        return file.read()


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Per document: how many ids it has, and digests of its ids and of its decoded text."""
    return encoded.select(
        "row.doc_id",
        F.size("made.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("made.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("made.decoded"), 256).alias("decoded_sha256"),
    )
