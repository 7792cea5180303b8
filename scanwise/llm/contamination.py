"""Finding benchmark passages in training documents by winnowing.

A passage counts as leaked when some run of `span` consecutive words of a benchmark item
occurs in a document. Comparing all runs would be costly, so both sides are reduced to
fingerprints: each run is represented by the smallest hash among its word n-grams, and runs
that follow one another mostly share it. Equal runs have equal fingerprints, so joining the
fingerprints misses nothing; each match is then extended over all runs it may stand for and
compared word by word. Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.llm.common import named, stored

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD), F.lit(0))


def _places(count: Column, length: int) -> Column:
    """0, 1, ... for every run of this many words; none if there are fewer."""
    return F.when(count >= length, F.sequence(F.lit(0), count - length)).otherwise(F.array().cast("array<int>"))


def _fingerprints(rows: DataFrame, span: int, gram: int, short: list[int]) -> DataFrame:
    """Adds `prints`: for each group of runs that share their smallest hash, the first run's
    place and that hash. A group has at most span - gram + 1 runs. Items shorter than span
    are looked for whole, so runs of their lengths (`short`) are all hashed."""
    wide = span - gram + 1
    counted = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w)))).withColumn("n", F.size("words"))
    hashed = lambda n: lambda i: F.xxhash64(F.lit(n), *[F.get("hashes", i + j) for j in range(n)])
    grams = counted.withColumn("grams", F.transform(_places(F.col("n"), gram), hashed(gram)))
    least = lambda i: F.least(*[F.get("grams", i + j) for j in range(wide)])
    runs = grams.withColumn("least", F.transform(_places(F.col("n"), span), least))
    new = lambda i: (i % wide == 0) | (F.get("least", i) != F.get("least", i - 1))
    found = [F.transform(F.filter(_places(F.col("n"), span), new), lambda i: F.struct(i.alias("at"), F.lit(span).alias("length"), F.get("least", i).alias("print")))]
    whole = lambda n: lambda i: F.struct(i.alias("at"), F.lit(n).alias("length"), hashed(n)(i).alias("print"))
    found += [F.transform(_places(F.col("n"), n), whole(n)) for n in short]
    return runs.withColumn("prints", F.concat(*found)).drop("hashes", "grams", "least")


def _text(start: Column, length: Column) -> Column:
    """The run's words with A-Z in lower case."""
    return F.translate(F.array_join(F.slice("words", start + 1, length), " "), CAPITALS, CAPITALS.lower())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", span: int = 10, gram: int = 5,
) -> DataFrame:
    """Per document: the id, n_words, n_hit (words inside any leaked run), items (ids of the
    items that leaked, as sorted strings) and spans (start word and length of each run).

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z in lower
    case. An item with fewer words than span, but some, is one run. Null and empty texts
    have no words; items without an id are left out. Rows that repeat an id are judged each
    on its own text. With an empty benchmark no document is hit."""
    # All explodes are outer ones: to leave out empty lists early, the planner would copy the
    # whole calculation of a list into a filter, many times over.
    item_rows = benchmark.select(named(item_id_col).cast("string").alias("item"), words(named(item_text_col)).alias("words"))
    item_rows = stored(item_rows.where("item is not null and size(words) > 0").distinct(), "benchmark-items")
    # At most span - 1 lengths, whatever the size of the benchmark.
    short = sorted(r.n for r in item_rows.select(F.size("words").alias("n")).where(F.col("n") < span).distinct().collect())
    prints = _fingerprints(item_rows, span, gram, short).select(F.explode_outer("prints").alias("p")).select("p.print").distinct()
    prints = stored(prints, "benchmark-prints")
    runs = item_rows.withColumn("n", F.size("words")).withColumn("length", F.least("n", F.lit(span)))
    runs = runs.select("item", "length", "words", F.explode_outer(F.sequence(F.lit(0), F.col("n") - F.col("length"))).alias("at"))
    runs = runs.select("item", _text(F.col("at"), F.col("length")).alias("run")).groupBy("run").agg(F.sort_array(F.collect_set("item")).alias("items"))
    runs = stored(runs, "benchmark-runs")

    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"), F.xxhash64(named(text_col)).alias("mark"))
    same = lambda a, b: a.id.eqNullSafe(b.id) & (a.mark == b.mark)
    marked = _fingerprints(texts.select("id", "mark", words(F.col("text")).alias("words")), span, gram, short)
    marked = marked.select("id", "mark", F.explode_outer("prints").alias("p")).select("id", "mark", "p.*")
    hits = marked.join(prints, "print", "left_semi").groupBy("id", "mark").agg(F.collect_set(F.struct("at", "length")).alias("hits"))
    hits = stored(hits, "contamination-hits")

    wide = span - gram + 1
    runs_of = lambda h: F.transform(
        F.sequence(h["at"], F.when(h["length"] == span, h["at"] + wide - 1).otherwise(h["at"])), lambda i: F.struct(i.alias("at"), h["length"].alias("length"))
    )
    near = texts.join(hits, same(texts, hits)).select(texts.id, texts.mark, "hits", words(F.col("text")).alias("words"))
    near = near.select("id", "mark", "words", F.explode_outer(F.array_distinct(F.flatten(F.transform("hits", runs_of)))).alias("span"))
    near = near.where(F.col("span.at") + F.col("span.length") <= F.size("words"))
    near = near.select("id", "mark", "span", _text(F.col("span.at"), F.col("span.length")).alias("run"))
    leaks = near.join(runs, "run").groupBy("id", "mark").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    leaks = leaks.select("id", "mark", "spans", F.size(covered).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))

    counted = texts.select("id", "mark", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(leaks, same(counted, leaks), "left").select(
        counted.id.alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("spans", F.array().cast("array<struct<at:int,length:int>>")).alias("spans"),
    )
