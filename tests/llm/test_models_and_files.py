"""Tokenizing, learned models, neighbours and secrets, on rows that the tests make up."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanwise.llm import language, nearest, pieces, quality, secrets, token_files

ODD = [None, "", " ", "a ", " a", "a  b", "▁x ▁", "▁ ", "a▁ b ▁▁ c", "日本 語\n\té", "ﬁ ½ Ⅷ", "It's DON'T!! 12x'll", "ß²", "\u0000", "word " * 5000]


def test_pieces_equal_the_library_and_cover_the_text(documents, tokenizer):
    model = tokenizer("piece_bpe_32k.model")
    library = pieces.PieceModel(model).library
    found = pieces.encode_pieces(documents(*enumerate(ODD)), model).select("row.doc_id", "made.*").collect()
    assert len(found) == len(ODD)
    for row in found:
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert row.ends[-1] == len(text.encode())
        spans = zip(row.starts, row.ends)
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()


def test_character_map_equals_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    characters = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("ﬁne éa ½", "㍿x①", "plain"):
        normal, origin = characters.apply(text.encode())
        assert "▁" + normal.decode().replace(" ", "▁") == library.normalize(text)
        assert len(origin) == len(normal) + 1 and origin[-1] == len(text.encode())


def test_sequence_files_return_every_token_in_order(documents, tokenizer):
    from tokenizers import Tokenizer

    definition = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_buffer(definition)
    texts = [*ODD, "a <|endoftext|> b", "x<|startoftext|>y<|endoftext|>", "<|EndOfText|> <|StartOfText|>é", "<|endoftext |>"]
    place, index = token_files.write_sequences(documents(*reversed(list(enumerate(texts)))), definition, end_id=2, length=16)
    found = sorted(token_files.sequence_checksums(place, index).collect())
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("highest, size", [(65535, 2), (65536, 4)])
def test_ids_take_no_more_bytes_than_the_highest_needs(tmp_path, highest, size):
    writer = token_files.SequenceWriter(str(tmp_path), 4, highest)
    ids = np.array([1, highest, 3, 4, 5], "<u4")
    assert writer.add(ids.tobytes()) == 0
    writer.close()
    reader = token_files.SequenceReader(str(tmp_path), writer.name)
    read = np.concatenate(list(reader.tokens(0, 5)))
    assert read.tolist() == ids.tolist() and read.dtype.itemsize == size
    assert reader.file.get_batch(0).column("mask").to_pylist() == [[True] * 4, [True, False, False, False]]


def test_language_by_compression(spark):
    draw = random.Random(0)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}
    rows = [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, "12 !!", "aa"), (202, "½ ² Ⅷ ①", "bb")], "doc_id long, text string, lang string")
    known = language.learn_dictionaries(docs.where("doc_id < 60"))
    found = {r.doc_id: r.lang for r in language.identify_language(docs, known).select("row.doc_id", "made.lang").collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert found[200] == found[201] == found[202] == "und"
    assert language.identify_language(docs, {}).where("made.lang <> 'und'").count() == 0


def test_quality_finds_the_bad_passage(spark):
    draw = random.Random(0)
    good = lambda: " ".join(draw.choices(["plain", "words", "in", "a", "row"], k=500))
    rows = [(i, good() + ("$$$ ### %%% " * 60 if i % 2 else "") + good(), 1 - i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.where("doc_id < 120"))
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).select("row.doc_id", "made.score").collect()}
    assert all((found[i] > 0.5) == bool(label) for i, _, label in rows)
    assert found[900] == found[901] and 0 <= found[900] <= 1


def test_quality_labels_of_their_own_meet_no_texts(spark):
    """The texts are made up."""
    rows = [(i % 50, f"text {i % 60} " * (i % 7 + 1), i % 3 % 2) for i in range(90)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(None, "no id"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(4, None), (None, 1)], "doc_id long, quality int")
    alone, joined = quality.learn_quality(docs, labels=labels, max_documents=100), quality.learn_quality(docs.join(labels, "doc_id"), max_documents=100)
    assert all(np.array_equal(alone.p[k], joined.p[k]) for k in joined.p)
    plan = quality._learning_rows(docs, labels, "text", "quality", "doc_id", 100)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "text" not in [plan.output().apply(i).name() for i in range(plan.output().size())]


def test_quality_without_labels_has_no_opinion(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, None, 1)], "doc_id long, text string, quality int")
    model = quality.learn_quality(docs)
    assert {r.score for r in quality.score_quality(docs, model).select("made.score").collect()} == {0.5}


def test_learning_quality_copies_no_more_than_a_part_of_the_passages():
    draw = np.random.default_rng(2)
    bags = [draw.random((20, quality.SIZE), np.float32) for _ in range(1000)]
    tracemalloc.start()
    quality.AttentionModel().fit(bags, np.arange(1000) % 2.0, epochs=1, batch=10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < sum(b.nbytes for b in bags) / 2


def test_quality_gradients_match_finite_differences():
    draw = np.random.default_rng(0)
    model, x, y = quality.AttentionModel(), draw.normal(size=(7, quality.SIZE)), np.array([1.0, 0.0, 1.0])
    first, owner, weight = np.array([0, 3, 4]), np.array([0, 0, 0, 1, 2, 2, 2]), np.array([1.0, 2.0, 0.5])

    def loss():
        score = model._forward(x, first, owner)[-1]
        return -(weight * (y * np.log(score) + (1 - y) * np.log(1 - score))).mean()

    for name, gradient in model._gradients(x, first, owner, y, weight).items():
        value, at = model.p[name], tuple(0 for _ in model.p[name].shape)
        value[at] += 1e-5
        high = loss()
        value[at] -= 2e-5
        low = loss()
        value[at] += 1e-5
        assert abs((high - low) / 2e-5 - gradient[at]) < 1e-6


def test_a_small_table_gives_every_neighbour(spark):
    vectors = np.random.default_rng(3).normal(size=(15, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(20, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.where("vec_id in (0, 20)")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in np.argsort(-(vectors @ vectors[0]), kind="stable") if i]


def test_neighbours_of_clustered_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(20, 16))[np.arange(400) % 20] + draw.normal(scale=0.2, size=(400, 16))
    vectors[300:330] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(400), -scores.round(10))) if i != query][:10]
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(mine) == 10
        hits += len(set(order) & set(mine))
    assert hits >= 180
    copies = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0 and 300 <= r.vec_id < 330]
    assert copies and copies == list(range(300, 300 + len(copies)))


def test_secrets_are_told_from_checksums(spark):
    # All keys and checksums below are made up for this test.
    draw = random.Random(0)
    value = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    text = lambda secret: f'see\n{"api_token = " if secret else "commit "}"{value()}" in this file'
    docs = spark.createDataFrame([*((i, text(i % 2), "a/b.py") for i in range(200)), (900, None, None), (901, "no keys", "x")], "doc_id long, text string, source string")
    found = secrets.candidates(docs)
    assert found.count() == 200
    learned = secrets.learn_filter(found.where("id < 120").withColumn("is_secret", F.col("id") % 2 == 1))
    assert secrets.scan_secrets(docs, learned).where(F.col("is_secret") != (F.col("id") % 2 == 1)).count() == 0


def test_assigned_values_are_candidates_whatever_their_length_and_signs(documents):
    # All passwords and keys below are made up for this test.
    text = """a b c d e password="Tr0ub4dor3" f g h
"api_key": "p@ss!w#rd", token = 'correct horse' secret: hunter
?token=abc&key=d!f password: str = "typed" key = "" password=
passwd == `x` my_token=0123456789abcdef0123, end"""
    found = sorted(secrets.candidates(documents((1, text), (2, None), (3, "the key to it"))).collect(), key=lambda r: r.first_at)
    expected = ["Tr0ub4dor3", "p@ss!w#rd", "correct horse", "hunter", "abc", "d!f", "typed", "x", "0123456789abcdef0123"]
    assert sorted(r.value for r in found) == sorted(expected)
    first = next(r for r in found if r.value == "Tr0ub4dor3")
    assert (first.before, first.after, first.at, first.first_at) == ('b c d e password="', "f g", 6, text.index("Tr0") + 1)
    words = text.replace("\n", " ").split(" ")
    assert all(r.value.split(" ")[0] in words[r.at - 1] for r in found)


def test_text_blocks_keep_order_and_nulls():
    from scanwise.llm.common import blocks

    batch = pa.record_batch([pa.array(["x" * 3_000_000, None, "y" * 3_000_000, "z"])], names=["text"])
    parts = list(blocks(batch, "text"))
    assert len(parts) > 1 and pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()


def test_secrets_without_labels_of_both_kinds(documents):
    found = secrets.candidates(documents((1, 'token = "a1B2c3D4e5F6"')))
    for label, kept in ((None, True), (True, True), (False, False)):
        learned = secrets.learn_filter(found.withColumn("is_secret", F.lit(label).cast("boolean")))
        assert [r.is_secret for r in secrets.judge_findings(found, learned).collect()] == [kept]


def test_a_scan_works_after_a_counted_export(spark, documents, scratch):
    from scanwise.sources.files import write_csv_folder

    write_csv_folder(spark.range(3), f"{scratch}/export")
    docs = documents(*[(i, f'{"token = " if i % 2 else "commit "}"{i:04}a1B2c3D4e5F6"') for i in range(40)])
    learned = secrets.learn_filter(secrets.label_by_rules(secrets.candidates(docs)))
    assert secrets.scan_secrets(docs, learned).where("is_secret").count() == 20
