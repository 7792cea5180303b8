"""Training sequences as Arrow files: fixed-length rows of token ids, read without copying.

Documents are tokenized in id order and joined end to end. Each Spark task writes one
Arrow IPC file whose record batches hold two fixed-size-list columns: `tokens`, equal-length
sequences of ids, and `mask`, true for an id and false for the padding after the file's last id.
Ids take two bytes each if the vocabulary allows it, else four; masks take one bit.
Because every row has the same size, row i of a file lies at a known place, and a reader
maps the file into memory and takes any sequence from it without decoding the rest.
An index table tells in which file and at which token each document begins.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanwise.llm.common import blocks, named, stored
from scanwise.plans.workspace import run_dir

SEQUENCE = 2048
ROWS_PER_BATCH = 256
CACHE_WORDS = 600_000

#: Splits lower-cased words of Latin letters, digits and ASCII signs as the tokenizer's own
#: pattern does; words with other characters are left to the library.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokenizer:
    """The tokenizers library's ids for whole texts, with known words looked up.

    A tokenizer that drops white space gives a text the ids of its words, one after the
    other, so only new words need the library. Others get whole texts."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(definition)
        self.highest = max(self.library.get_vocab().values())
        steps = json.loads(definition)
        #: Marks such as <|endoftext|> have one id wherever they stand; only the library finds them.
        self.marks = [mark["content"].lower() for mark in steps.get("added_tokens") or []]
        self.by_word = self._drops_space(steps) and all(re.fullmatch("[!-~]+", mark) for mark in self.marks)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.signs = {b: 256 + i for i, b in enumerate(others)}  # how byte-level models spell bytes

    @staticmethod
    def _drops_space(steps: dict) -> bool:
        normal = [n["type"] for n in (steps.get("normalizer") or {}).get("normalizers", [])]
        split = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        kinds = [s.get("type") for s in split]
        return (
            normal == ["NFC", "Replace", "Lowercase"]
            and kinds == ["Split", "ByteLevel"]
            and split[0]["pattern"] == {"Regex": PATTERN}
            and (split[0]["behavior"], split[0]["invert"]) == ("Removed", True)
            and not (split[1]["add_prefix_space"] or split[1]["use_regex"])
        )

    def _part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            spelled = part.encode().decode("latin-1").translate(self.signs)
            ids = self.parts[part] = array("I", [t.id for t in self.library.model.tokenize(spelled)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        if PLAIN.fullmatch(word) and not any(mark in lower for mark in self.marks):
            ids = b"".join([self._part(p) for p in PARTS.findall(lower)])
        else:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
            self.parts.clear()
        known = self.words
        return b"".join([i if (i := known.get(w)) is not None else self._word(w) for w in text.split(" ")])


@lru_cache(maxsize=2)
def loaded(definition: bytes) -> WordTokenizer:
    """One tokenizer for each Python worker, so that words stay known from task to task."""
    return WordTokenizer(definition)


def open_place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, such as file:/a, hdfs://b/c or s3://d/e."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


class SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them in batches of bounded size."""

    def __init__(self, folder: str, length: int, highest: int):
        self.length, self.written, self.waiting, self.held = length, 0, [], 0
        self.kind = np.dtype("<u2" if highest < 1 << 16 else "<u4")
        kinds = [pa.field(n, pa.list_(t, length)) for n, t in (("tokens", pa.from_numpy_dtype(self.kind)), ("mask", pa.bool_()))]
        self.schema = pa.schema(kinds)
        place, path = open_place(folder)
        place.create_dir(path)
        # An attempt that is repeated elsewhere writes a file of its own.
        self.name = f"{uuid.uuid4().hex}.arrow"
        self.sink = place.open_output_stream(f"{path}/{self.name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> int:
        """Append ids; returns the place of the first one in the file."""
        at = self.written
        self.waiting.append(ids)
        self.written += len(ids) // 4
        self.held += len(ids) // 4
        if self.held >= self.length * ROWS_PER_BATCH:
            self._write(self.length * ROWS_PER_BATCH)
        return at

    def _write(self, size: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            self._batch(ids[start : start + size], size)
        self.waiting, self.held = [ids[whole:].tobytes()], len(ids) - whole

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids.astype(self.kind), mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.frombuffer(b"".join(self.waiting), "<u4")
            self._batch(np.concatenate([ids, np.zeros(-len(ids) % self.length, "<u4")]), len(ids))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to one file: rows are found by arithmetic and not copied."""

    def __init__(self, folder: str, name: str):
        place, path = open_place(folder)
        local = isinstance(place, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else place.open_input_file(f"{path}/{name}"))
        self.length = self.file.schema.field("tokens").type.list_size
        self.at, self.held = -1, np.zeros(0, "<u4")

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from this place on, in as many pieces as there are batches."""
        size = self.length * ROWS_PER_BATCH
        while count > 0:
            if start // size != self.at:
                self.at = start // size
                self.held = self.file.get_batch(self.at).column("tokens").flatten().to_numpy()
            piece = self.held[start % size : start % size + count]
            yield piece
            start, count = start + len(piece), count - len(piece)


def write_sequences(
    docs: DataFrame, definition: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE,
) -> tuple[str, DataFrame]:
    """Tokenize every whole text, add the end id, and write all ids in ascending order of
    the documents' ids. Returns the folder of Arrow files and the index: the document's id,
    its file, its first token there (`at`), its `n_tokens`, and `start`, the number of ids
    before it in all files.

    A null text counts as empty and has only the end id. A null id comes first; rows that
    repeat an id are all written. An empty table gives an empty index."""
    folder = run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file = loaded(definition), None
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for block in blocks(batch, "text"):
                file = file or SequenceWriter(folder, length, max(tokenizer.highest, end_id))
                coded = [tokenizer.encode(t) + end for t in block.column("text").fill_null("").to_pylist()]
                yield pa.record_batch(
                    [
                        block.column("id"),
                        pa.array([file.name] * len(coded), pa.string()),
                        pa.array([file.add(ids) for ids in coded], pa.int64()),
                        pa.array([len(ids) // 4 for ids in coded], pa.int64()),
                    ],
                    names=["id", "file", "at", "n_tokens"],
                )
        if file:
            file.close()

    ordered = docs.select(named(id_col).alias("id"), named(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    kind = ordered.schema["id"].dataType.simpleString()
    index = stored(ordered.mapInArrow(write, f"id {kind}, file string, at long, n_tokens long"), "token-index")
    # One row for each file: as many as there were write tasks.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min(F.struct(F.col("id").isNotNull(), "id")).alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("file", before.alias("before"))
    index = index.join(starts, "file").select(
        F.col("id").alias(id_col), "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start")
    )
    return folder, index


def sequence_checksums(folder: str, index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read every document's ids back from the files and give their place and CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(folder, file)
                crc = 0
                for piece in reader.tokens(at, count):
                    crc = zlib.crc32(piece.astype("<u4"), crc)
                sums.append(crc)
            kept = [batch.column(c) for c in (id_col, "start", "n_tokens")]
            yield pa.record_batch([*kept, pa.array(sums, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    index = index.select(named(id_col), "start", "n_tokens", "file", "at")
    kind = index.schema[id_col].dataType.simpleString()
    return index.mapInArrow(read, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")
