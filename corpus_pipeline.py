"""From raw documents to training tokens in five steps.

Each step takes (spark, docs, folder), where folder holds the tables that it learns from or
compares with, and returns the documents it keeps; the last returns their tokens. Run
together, each step's result is written to the shared folder before the next one reads it,
so a lost executor never sets the work back by more than a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanwise.llm import contamination, jobs, lines, near_duplicates, pieces, quality
from scanwise.llm.common import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    scored = quality.score_quality(docs, jobs.learned_quality(docs, folder))
    return scored.where(F.col("made.score") >= jobs.KEEP_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that occurred before, exactly or nearly."""
    kept = lines.drop_repeated_lines(docs, stored(lines.find_repeated_lines(docs), "repeated-lines"))
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written once so that it stays the same. Ids
    can't tell rows apart where they are missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Of rows with equal
    ids and texts one stays, also if the text is too short to have near duplicates."""
    rows = numbered(docs)
    groups = near_duplicates.group_near_duplicates(rows, "_row").withColumn("_group", F.when(F.col("n_shingles") > 0, F.col("component_id")))
    ids = rows.select("_row", "doc_id", F.xxhash64("text").alias("_mark")).join(groups.select("_row", "_group"), "_row")
    alone = F.when(F.col("_group").isNull(), F.struct("doc_id", "_mark"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    kept = stored(ids.groupBy("_group", alone.alias("_alone")).agg(first.alias("first")).select("first._row"), "first-of-groups")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = numbered(docs)
    found = contamination.find_contamination(rows, read_table(spark, folder, "benchmark"), "_row")
    return rows.join(stored(found.where("n_hit > 0").select("_row"), "contaminated"), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, and the bytes of the text that each stands for."""
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model, keep=["doc_id", "lang", "source"])
    return encoded.select("row.*", "made.ids", "made.starts", "made.ends")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
