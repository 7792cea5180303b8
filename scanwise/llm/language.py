"""Language identification by compression.

Each language is a raw-content zstandard dictionary made of texts known to be in it. A text
is compressed with every dictionary; it belongs to the language whose dictionary makes it
smallest, because its words and endings are found there. The verdict is marked as uncertain
when the next language comes close.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanwise.llm.common import map_texts, named

UNDETERMINED = "und"
PIECE = 4096  # bytes compressed at a time, so that the dictionary counts throughout a long text
FILL = b" " * 512  # the library stores a piece as it is unless enough can be saved; this always can
LETTER = regex.compile(r"\p{L}")
SIGNS = bytes(b for b in range(128) if not chr(b).isalpha() and b != 32)

VERDICT = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("certain", T.BooleanType()),
])


def plain(text: str) -> bytes:
    """Letters and spaces in lower case: signs and digits tell little about the language."""
    return text.replace("\n", " ").lower().encode().translate(None, SIGNS)


def learn_dictionaries(
    examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    texts_per_language: int = 250, longest: int = 8000,
) -> dict[str, bytes]:
    """A dictionary for each language, from at most texts_per_language of its texts of up to
    `longest` characters, chosen by a hash of id and text: 2 MB a language at most. Rows without
    a text or a language, and longer texts, are left out; the texts used are used whole."""
    known = examples.select(named(id_col).cast("string").alias("id"), named(text_col).alias("text"), named(lang_col).alias("lang"))
    known = known.where((F.length("text") <= longest) & F.col("lang").isNotNull())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id", "text"), "text"))
    texts: dict[str, list[bytes]] = {}
    for row in known.withColumn("turn", turn).where(F.col("turn") <= texts_per_language).orderBy("lang", "turn").collect():
        texts.setdefault(row.lang, []).append(plain(row.text))
    return {lang: b" ".join(found) for lang, found in texts.items() if any(found)}


class Compressors:
    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...], level: int):
        import zstandard

        self.languages = [lang for lang, _ in dictionaries]
        self.compress = []
        for _, content in dictionaries:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compress.append(zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False).compress)

    def judge(self, text: str | None, min_margin: float) -> tuple[str, float, float, bool]:
        if text is None or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0, False
        letters = plain(text)
        pieces = [letters[i : i + PIECE] for i in range(0, len(letters), PIECE)]
        sizes = np.array([sum(len(compress(p + FILL)) for p in pieces) for compress in self.compress], float)
        best = int(sizes.argmin())
        second = np.partition(sizes, 1)[1] if len(sizes) > 1 else sizes[0] * 2
        margin = float((second - sizes[best]) / second)
        score = float(1 / np.exp((sizes[best] - sizes) / 4).sum())
        return self.languages[best], score, margin, margin >= min_margin


@lru_cache(maxsize=2)
def loaded(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> Compressors:
    return Compressors(dictionaries, level)


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", keep: list[str] | None = None,
    min_margin: float = 0.02, level: int = 3,
) -> DataFrame:
    """The language of every whole text.

    Returns a struct `row` of the kept columns (all, unless named) and a struct `made`:
    lang, score (0 to 1, the share of the chosen language when code lengths are read as
    likelihoods), margin (how much smaller its code is than the next one's) and certain
    (the margin is at least min_margin). A null text, or one without a letter, is `und`
    with score 0; of equal languages the first by name is chosen."""
    known = tuple(sorted(dictionaries.items()))

    def make(texts: pa.Array) -> list[pa.Array]:
        judge = loaded(known, level).judge
        found = [judge(text, min_margin) for text in texts.to_pylist()]
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]

    return map_texts(docs, named(text_col), make, VERDICT, keep or docs.columns)
