"""A quality classifier that weighs the passages of a document.

A document has one label but many passages, and a few bad ones may spoil it. Every passage
of the whole text is encoded from its writing pattern: how often one kind of character
follows another, how repetitive it is, how long its words are. A gated attention network
learns from the documents' labels alone which passages matter, and scores the weighted sum
of the passage codes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanwise.llm.common import map_texts, named, text_bytes

PASSAGE = 2000  # bytes
KINDS = 20
SIZE = KINDS * KINDS + 3


def _kinds() -> np.ndarray:
    """The kind of each byte: letters by case, digits, white space, common signs one by one."""
    kinds = np.full(256, 19, np.uint8)
    kinds[[*b"abcdefghijklmnopqrstuvwxyz"]] = 0
    kinds[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
    kinds[[*b"0123456789"]] = 2
    kinds[128:] = 3
    kinds[:32] = 4
    for kind, signs in enumerate((b" ", b"\n", b".", b",", b"!?", b"'\"`", b"()[]{}", b"<>", b"|", b"*#", b"$%&", b"-_=+", b":;", b"/\\@~^"), 5):
        kinds[[*signs]] = kind
    return kinds


BYTE_KINDS = _kinds()


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and how many passages each text has (at least one)."""
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(offsets[:-1], counts) + (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * PASSAGE
    ends = np.minimum(starts + PASSAGE, np.repeat(offsets[1:], counts))
    sizes = ends - starts
    features = np.zeros((len(starts), SIZE), np.float32)
    kinds = BYTE_KINDS[data].astype(np.int64)
    owner = np.repeat(np.arange(len(starts)), sizes)  # passages cover the texts without gaps
    pairs = owner[:-1] * KINDS**2 + kinds[:-1] * KINDS + kinds[1:]
    pairs = pairs[owner[:-1] == owner[1:]]
    table = np.bincount(pairs, minlength=len(starts) * KINDS**2).reshape(len(starts), -1)
    features[:, : KINDS**2] = np.sqrt(table / np.maximum(sizes, 1)[:, None])
    spaces = np.bincount(owner, (kinds == 5) | (kinds == 6), minlength=len(starts))
    features[:, -3] = np.log1p(sizes / (spaces + 1)) / 3
    features[:, -2] = np.log1p(sizes) / 8
    raw = data.tobytes()
    packed = [len(zlib.compress(raw[a:b], 1)) for a, b in zip(starts.tolist(), ends.tolist())]
    features[:, -1] = np.array(packed) / (sizes + 20)
    return features, counts


class AttentionModel:
    """Passage code h = tanh(We x), weight a ~ exp(w (tanh(V h) * sigmoid(U h))), and the
    document's score sigmoid(t sum(a h))."""

    def __init__(self, codes: int = 24, attention: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = {"We": (SIZE, codes), "be": (codes,), "V": (codes, attention), "U": (codes, attention), "w": (attention,), "t": (codes,), "c": (1,)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("be", "c")) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(SIZE, np.float32), np.ones(SIZE, np.float32)

    def _forward(self, x: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh(x @ p["We"] + p["be"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        e = (v * u) @ p["w"]
        a = np.exp(e - np.maximum.reduceat(e, first)[owner])
        a /= np.add.reduceat(a, first)[owner]
        z = np.add.reduceat(a[:, None] * h, first)
        return h, v, u, a, z, 1 / (1 + np.exp(-np.clip(z @ p["t"] + p["c"], -30, 30)))

    def without_opinion(self) -> AttentionModel:
        self.p["t"][:] = 0
        return self

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        return self._forward((features - self.mean) / self.scale, first, np.repeat(np.arange(len(counts)), counts))[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 0.003, decay: float = 1e-3) -> AttentionModel:
        """Adam on the log loss; both labels weigh alike in sum, however rare one is. The bags are
        scaled batch by batch, and measured a few columns at a time, as copies of all take much memory."""
        for i in range(0, SIZE, 32):
            some = np.concatenate([b[:, i : i + 32] for b in bags])
            self.mean[i : i + 32], self.scale[i : i + 32] = some.mean(0), some.std(0) + 0.02
        weights = np.where(labels > 0.5, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        draw, m, s, step = np.random.default_rng(1), {}, {}, 0
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for some in np.array_split(order, max(1, len(bags) // batch)):
                counts = np.array([len(bags[i]) for i in some])
                first, owner = np.concatenate([[0], np.cumsum(counts)[:-1]]), np.repeat(np.arange(len(some)), counts)
                step += 1
                for k, g in self._gradients((np.concatenate([bags[i] for i in some]) - self.mean) / self.scale, first, owner, labels[some], weights[some]).items():
                    g = g + decay * self.p[k]
                    m[k], s[k] = 0.9 * m.get(k, 0) + 0.1 * g, 0.999 * s.get(k, 0) + 0.001 * g * g
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x, first, owner, y, weight) -> dict[str, np.ndarray]:
        p = self.p
        h, v, u, a, z, score = self._forward(x, first, owner)
        d = weight * (score - y) / len(y)
        dz = d[:, None] * p["t"]
        da = (dz[owner] * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, first)[owner])
        dv, du = de[:, None] * p["w"] * u * (1 - v * v), de[:, None] * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * dz[owner] + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
        return {"We": x.T @ dh, "be": dh.sum(0), "V": h.T @ dv, "U": h.T @ du, "w": (v * u).T @ de, "t": z.T @ d, "c": d.sum(keepdims=True)}


def _learning_rows(docs: DataFrame, labels: DataFrame | None, text_col: str, label_col: str, id_col: str, longest: int) -> DataFrame:
    """(turn, label) of every row that can be learned from. Texts stay behind: only hashes of
    them meet the labels."""
    turn = F.xxhash64(named(id_col).cast("string"), named(text_col)).alias("turn")
    short = docs.where(F.length(named(text_col)) <= longest)
    if labels is None:
        rows = short.select(turn, named(label_col).cast("int").alias("label"))
    else:
        marks = labels.select(named(id_col).alias("id"), named(label_col).cast("int").alias("label"))
        rows = short.select(named(id_col).alias("id"), turn).join(marks.where(F.col("label").isin(0, 1)), "id").select("turn", "label")
    return rows.where(F.col("label").isin(0, 1))


def learn_quality(
    docs: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
    max_documents: int = 6000, longest: int = 50_000, labels: DataFrame | None = None,
) -> AttentionModel:
    """Fit the model on every passage of at most max_documents labelled rows, chosen by a hash
    of id and text. Rows without a text or a label, and texts of over `longest` characters, are
    left out. Without any row left, every text scores 0.5. The labels may be in a table of their
    own, `labels`, with the same id column."""
    chosen = _learning_rows(docs, labels, text_col, label_col, id_col, longest).orderBy("turn", "label").limit(max_documents).toArrow()
    if not len(chosen):
        return AttentionModel().without_opinion()
    turns = docs.sparkSession.createDataFrame(chosen.select(["turn"]).group_by("turn").aggregate([]))
    texts = docs.select(F.xxhash64(named(id_col).cast("string"), named(text_col)).alias("turn"), named(text_col).alias("text"))
    texts = texts.where(F.length("text") <= longest).join(F.broadcast(turns), "turn", "left_semi").dropDuplicates(["turn"])
    kind = T.StructType([T.StructField("features", T.BinaryType())])  # packed: most are zero

    def make(texts: pa.Array) -> list[pa.Array]:
        features, counts = encode_passages(*text_bytes(texts))
        return [pa.array([zlib.compress(some.tobytes(), 1) for some in np.split(features, np.cumsum(counts)[:-1])], pa.binary())]

    found = map_texts(texts, F.col("text"), make, kind, ["turn"]).toArrow()
    rows = zip(found.column("row"), found.column("made"))
    by_turn = {row["turn"].as_py(): np.frombuffer(zlib.decompress(made["features"].as_py()), np.float32).reshape(-1, SIZE) for row, made in rows}
    bags = [by_turn[turn] for turn in chosen.column("turn").to_pylist()]
    return AttentionModel().fit(bags, chosen.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1, higher meaning that label 1 is likelier.

    Returns a struct `row` of the kept columns (all, unless named) and a struct `made` with
    the score. A null text counts as empty; an empty text is one empty passage and has a
    score like any other. Equal texts have equal scores."""

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(*encode_passages(*text_bytes(texts))), pa.float64())]

    return map_texts(docs, named(text_col), make, T.StructType([T.StructField("score", T.DoubleType())]), keep or docs.columns)
