"""Byte-level BPE, periodic runs and whitening against a library or a plain version, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanwise.llm import byte_pairs, jobs, periodic, whitening

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  a", "a \n b\t", "It's 'sam' we'll 're''s", " 's", "日本語  é½Ⅷ²🙂", "\u0000", "=" * 900, "q" * 500, "word " * 3000]


def test_byte_pairs_equal_the_library_and_decode(documents, tokenizer):
    import tiktoken

    ranks = byte_pairs.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(0)
    signs = [*"aetsl'' \n1é日🙂!-=q", "'s", "'ll", " the", "\r\n"]
    texts = ODD + ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(500)]
    docs = documents(*enumerate(texts)).withColumn("ids", F.lit("clashes")).withColumn("rows", F.lit(1))
    encoded = byte_pairs.encode_bytes(docs, ranks)
    found = encoded.select("row.doc_id", "row.ids", encoded.ids.alias("found"), byte_pairs.decode_bytes(encoded.ids, ranks).alias("decoded")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row.ids, row.found, bytes(row.decoded)) == ("clashes", library.encode_ordinary(text), text.encode())
    assert byte_pairs.encode_bytes(docs.limit(0), ranks).count() == 0


def test_many_different_words_are_joined_in_few_array_steps(tokenizer):
    """The words are made up."""
    ranks = byte_pairs.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    draw = random.Random(2)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 14))).encode() for _ in range(100_000)]
    merges, steps = byte_pairs.Merges(ranks), []
    find = merges.find
    merges.find = lambda *tokens: steps.append(1) or find(*tokens)
    ids, counts = merges.encode(pa.array(words, pa.binary()))
    assert len(steps) < 500
    tokens = {rank: token for token, rank in ranks.items()}
    ends = np.cumsum(counts)
    assert all(b"".join(tokens[i] for i in ids[end - n : end]) == word for word, n, end in zip(words, counts, ends))


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing words one by one."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, period) for (a, b), period in found.items()), key=lambda run: (run[0], run[2]))


def test_periodic_runs_equal_a_plain_search(documents):
    draw = random.Random(1)

    def text() -> str:
        parts = []
        for _ in range(draw.randrange(7)):
            unit = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(1, 7))
            parts += (unit * 9)[: draw.randint(1, 60)]
        return " ".join(parts)

    texts = [*ODD, "a a a a a", "a\va\f a a\ra\n\na", "A a A a A a A a", "x " * 20000, *(text() for _ in range(600))]
    docs = documents(*enumerate(texts)).withColumn("runs", F.lit("clashes"))
    found = periodic.collapse_periodic_runs(docs).select("row.doc_id", "row.runs", F.col("made.runs").alias("found"), "made.text").collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^ \t-\r]+", texts[row.doc_id] or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        assert (row.runs, [tuple(run) for run in row.found]) == ("clashes", runs)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_the_most_repetitive_run_is_reported(documents):
    found = {r.doc_id: r for r in jobs.periodic_runs(documents((1, "a b " * 5 + "c c c c c c"), (2, "plain"))).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (2, 10, 6, 1, 6000)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (0, None, None)


@pytest.mark.parametrize("kind", ["plain", "equal values", "close values", "few directions", "one dimension"])
def test_leading_eigenvectors(kind):
    draw = np.random.default_rng(0)
    q = np.linalg.qr(draw.standard_normal((24, 24)))[0]
    values = {"equal values": np.full(24, 3.0), "close values": np.append(5 - np.arange(6) * 1e-10, np.linspace(1, 0.1, 18)),
              "few directions": np.append([3, 2, 1], np.zeros(21))}.get(kind, np.linspace(0.5, 9, 24))
    matrix = np.array([[4.0]]) if kind == "one dimension" else (q * values) @ q.T
    count = min(8, len(matrix))
    found, vectors = whitening.leading_eigenvectors(matrix, count)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitening_ignores_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    plain = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5)) * 50 + 1e6).round().astype(int)
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(plain)]
    odd = [(1000, None), (1001, [1, None, 3, 4, 5]), (1002, []), *[(2000 + i, rows[0][1]) for i in range(500)]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(3)
    found = jobs.whitened_vectors(vectors).orderBy("vec_id", "component").collect()
    assert len(found) == (300 + 500) * 5 and {r.n for r in found} == {300}
    white = np.array([r.whitened for r in found]).reshape(-1, 5)[:300]
    assert np.allclose(white.T @ white / 300, np.eye(5), atol=1e-9) and np.allclose(white.mean(0), 0, atol=1e-9)
    assert found[0].identity_error < 1e-9 and abs(sum(r.explained for r in found[:5]) - 1) < 1e-12
    assert jobs.whitened_vectors(vectors.where("vec_id between 1000 and 1002")).count() == 0
    assert jobs.whitened_vectors(vectors.where("vec_id >= 2000")).count() == 0  # equal vectors have no spread


def test_vectors_of_fractions_and_not_numbers(spark):
    rows = [(1, [0.5, 1.0]), (2, [1.5, -1.0]), (3, [2.0, 0.25]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "id int, v array<float>")
    fitted, _ = whitening.fit_whitening(vectors, "v")
    assert fitted.count == 3 and whitening.whiten(vectors, "v", fitted).count() == 3
