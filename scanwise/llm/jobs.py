"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanwise.llm import byte_pairs, contamination, language, lines, near_duplicates, nearest, periodic, pieces, quality, repeats, token_files, whitening
from scanwise.llm.common import read_table

KEEP_SCORE = 0.7


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.piece_digests(pieces.encode_pieces(read_table(spark, folder, "documents"), model, keep=["doc_id"]))


def token_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as Arrow files of equal-length token sequences; where each
    document lies in them, and a checksum of its ids as read back."""
    definition = tokenizer_file("word_bpe_49k.json")
    place, index = token_files.write_sequences(read_table(spark, folder, "documents"), definition, end_id=2)
    return token_files.sequence_checksums(place, index)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    known = language.learn_dictionaries(docs.where(~held_out()))
    found = language.identify_language(docs, known, keep=["doc_id"]).select("row.*", "made.*")
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "margin", "certain")


def learned_quality(docs: DataFrame, folder: str) -> quality.AttentionModel:
    labels = read_table(docs.sparkSession, folder, "labels").select("doc_id", "quality")
    return quality.learn_quality(docs.where(~held_out()), labels=labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is high enough to keep it."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, learned_quality(docs, folder), keep=["doc_id"]).select("row.doc_id", "made.score")
    kept = (F.col("score") >= KEEP_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", kept.alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    found = contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the numbers of its lines that occurred before, exactly or nearly."""
    found = lines.find_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    found = repeats.find_repeated_bytes(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as counts and digests."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_bytes(read_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    little_endian = [i.to_bytes(4, "little").decode("latin-1") for i in range(max(ranks.values()) + 1)]
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.latin_bytes(F.col("ids"), little_endian), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's whitened coordinates, a row for each component, with how far the vector lies
    from the mean and how well the projection whitens. vectors has whole numbers in `vector`."""
    fitted, fit = whitening.fit_whitening(vectors, "vector", components)
    if fitted is None:
        fitted = whitening.Whitening(0, *[np.zeros(0)] * 4)
    error = whitening.identity_error(fit, fitted) if len(fitted.eigenvalues) else 0.0
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    apart = F.zip_with("row.vector", sums, lambda x, s: (x * fitted.count - s) * (x * fitted.count - s))
    white = whitening.whiten(vectors, "vector", fitted).select(
        "row.vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("vector").alias("i", "whitened")
    )
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained])
    return white.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).cast("double").alias("explained"), F.lit(error).alias("identity_error"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document with its most repetitive run of words, and digests of all runs and of the
    text without their repetitions."""
    found = periodic.collapse_periodic_runs(docs, keep=["doc_id"]).select("row.doc_id", "made.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # The quotients of runs of fewer than some million words differ if they aren't equal.
    most = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    first = found.withColumn("most", most).select("*", (-F.col("most.col2")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.col3")).alias("period"))
    whole = lambda c: F.col(c).cast("long").alias(c)
    return first.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), whole("start"), whole("length"), whole("period"),
        F.floor(F.col("length") * F.lit(1000).cast("long") / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
