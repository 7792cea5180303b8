"""Finding credentials in documents, with a random forest that removes false alarms.

Any long string that mixes letters and digits may be a key, as may any value assigned to one, but most are checksums, ids or
placeholders. What tells them apart is how long they are, how their characters alternate,
how much of them is plain words, which file they are in and which words stand next to them.
A forest learns this from findings that people have labelled. All steps are DataFrame
operations and run in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.llm.common import named

LONG = 16
SIGNS = r"A-Za-z0-9_+/\-"
VALUE = rf"[{SIGNS}]{{{LONG},}}={{0,2}}"
#: A letter and a digit, or capitals throughout.
MIXED = rf"[0-9][{SIGNS}]*[A-Za-z]|[A-Za-z][{SIGNS}]*[0-9]|^[A-Z]+$"
WORD = r"[\p{L}]{2,}"
#: What stands before an assigned secret: its name, a sign such as = or :, and any quote.
ASSIGNMENT = r"""(?i)(?:password|passwd|token|secret|key)["'`\]]{0,2}[ \t]*+(?::[ \t]*+[\w.\[\]|]++[ \t]++=|=++>?+|:=?+)[ \t]*+["'`]?"""
#: Up to the closing quote on the same line, or else up to white space without closing signs.
ASSIGNED = "|".join(f"(?<={q})(?![ \\t]*+{q})[^{q}\\n]++(?={q})" for q in "\"'`") + r"""|(?!["'`])\S*[^\s"'`,;)}\]]"""


def _assigned(docs: DataFrame) -> DataFrame:
    """Values of any length and signs that are assigned to a password, token, secret or key."""
    pattern = F.lit(f"{ASSIGNMENT}(?=({ASSIGNED}))")
    names, values = (F.regexp_extract_all("text", pattern, F.lit(i)) for i in (0, 1))
    rows = docs.select("id", "path", "text", F.split("text", pattern, -1).alias("between"), names.alias("names"), values.alias("values"))
    each = rows.select("*", F.posexplode_outer("values").alias("i", "value")).where("i is not null")
    start = F.aggregate(F.sequence(F.lit(0), "i"), F.lit(0), lambda sum, j: sum + F.length(F.get("between", j)) + F.length(F.get("names", j)))
    # Without quotes, a further setting such as &name= ends the value.
    quoted = F.get("names", F.col("i")).rlike("[\"'`]$")
    value = F.when(quoted, F.col("value")).otherwise(F.regexp_replace("value", r"(?<=.)[&,;][\w.\-]+=.*", ""))
    each = each.select("id", "path", "text", value.alias("value"), start.alias("start"))
    spaced = F.translate("text", "\n\t", "  ")
    head = F.substr(spaced, F.lit(1), F.col("start"))
    rest = F.substr(spaced, F.col("start") + F.length("value") + 1)
    return each.select(
        "id", "path", F.substring_index(head, " ", -5).alias("before"), "value",
        F.regexp_replace(F.substring_index(rest, " ", 3), "^[^ ]* ?", "").alias("after"),
        (F.length(head) - F.length(F.translate(head, " ", "")) + 1).alias("at"), F.position(F.col("value"), F.col("text")).alias("first_at"),
    )


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every long run of letters, digits and key signs that may be a secret, and every value
    assigned to a password, token, secret or key, whatever it looks like: id, path, the value, the four words before and the two after it, the value's place among the words of
    the text (from 1) and the character at which it first occurs there."""
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        named(id_col).alias("id"), named(path_col).cast("string").alias("path"), text.alias("text"),
        F.split(F.translate(text, "\n\t", "  "), " ").alias("words"),
    )
    long = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.length(F.get("words", i - 1)) >= LONG)
    near = lambda first, last: F.array_join(F.slice("words", F.greatest(first, F.lit(1)), F.greatest(last - F.greatest(first, F.lit(1)) + 1, F.lit(0))), " ")
    word = F.get("words", F.col("at") - 1)
    # An outer explode, or the planner would split each text once more to find empty lists.
    each = rows.select("*", F.explode_outer(long).alias("at")).where("at is not null")
    each = each.select("id", "path", "text", "at", word.alias("word"), near(F.col("at") - 4, F.col("at") - 1).alias("before"), near(F.col("at") + 1, F.col("at") + 2).alias("after"))
    each = each.select("*", F.explode_outer(F.regexp_extract_all("word", F.lit(VALUE), F.lit(0))).alias("value")).where(F.col("value").rlike(MIXED))
    runs = each.select(
        "id", "path", F.concat_ws(" ", "before", F.substr("word", F.lit(1), F.position(F.col("value"), F.col("word")) - 1)).alias("before"), "value", "after",
        "at", F.position(F.col("value"), F.col("text")).alias("first_at"),
    )
    is_run = F.col("value").rlike(f"^{VALUE}$") & F.col("value").rlike(MIXED)
    return runs.union(_assigned(rows).where(~is_run))


def _features(dictionary: list[str]) -> dict[str, Column]:
    value, path = F.col("value"), F.lower(F.coalesce("path", F.lit("")))
    length = F.length(value).cast("double")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    covered = F.regexp_replace(F.lower(value), "|".join(dictionary) or "$^", "")
    return {
        "size": length,
        "digits": count("[0-9]"),
        "capitals": count("[A-Z]"),
        "signs": count(r"[_+/=\-]"),
        "beyond_hex": count("[G-Zg-z]"),
        "digit_to_letter": count("(?<=[0-9])(?=[A-Za-z])"),
        "letter_to_digit": count("(?<=[A-Za-z])(?=[0-9])"),
        "case_changes": count("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "vowel_changes": count("(?<=[aeiouAEIOU])(?=[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])"),
        "repeats": count(r"(.)(?=\1)"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "in_words": 1 - F.length(covered) / length,
        "assigned": F.coalesce(F.col("before"), F.lit("")).rlike("""[:=]\\s*["'`]?$""").cast("double"),
        "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
        "path_is_test": path.rlike("test|spec|mock|fixture|example|sample").cast("double"),
        "path_is_listing": path.rlike(r"\.(lock|sum|map|svg|csv|log)$").cast("double"),
        "path_is_setting": path.rlike(r"\.(env|ya?ml|json|toml|ini|cfg|conf|properties)$").cast("double"),
    }


def _described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The findings with number features, and the words before and after the value."""
    words = lambda side, text: F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0)), lambda w: F.concat(F.lit(side), w)
    )
    near = F.concat(F.slice(F.reverse(words("<", "before")), 1, 3), F.slice(words(">", "after"), 1, 2))
    return found.withColumns({f"f_{k}": F.coalesce(v, F.lit(0.0)) for k, v in _features(dictionary).items()} | {"near": near})


#: Keys of known providers.
KNOWN = (
    r"^(A[KS]IA[0-9A-Z]{16}|gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w\-]{20,}|xox[abeprs]-[\w\-]{10,}"
    r"|[rs]k_(live|test)_\w{16,}|sk-[\w\-]{20,}|AIza[\w\-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30,})$"
)
#: What stands for a value, is code, or is a plain name.
NO_VALUE = (
    r"(?i)^(none|null|nil|true|false|undefined|str|string|int|bytes|changeme|x+|\*+|\.+)$|^(your|example|placeholder|<|\$|%|\{)|\w[(\[]"
    r"|^[a-z_]+([.,]\w*)*$"
)
CHECKSUM = r"""(?i)(commit|revision|sha-?[0-9]*|md5|checksum|digest|etag|integrity|uuid|hash)["'`]?\s*[:=]?\s*["'`]?$"""
#: The name assigned to, as a word of its own or the last part of one.
SECRET_NAME = rf"(?<![A-Za-z]){ASSIGNMENT}$"


def label_by_rules(found: DataFrame) -> DataFrame:
    """Findings that are plainly secrets or plainly none, to learn from where people have
    labelled nothing. Keys of known providers and values of mixed signs that are assigned to a
    password, token, secret or key are secrets; checksums, placeholders, code and names are
    none. Findings that no rule decides are left out."""
    value, before = F.col("value"), F.col("before")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.rlike(r"[A-Za-z0-9][!@#$%^&*?~]")
    label = (
        F.when(value.rlike(KNOWN), True)
        .when(value.rlike(NO_VALUE), False)
        .when(before.rlike(SECRET_NAME) & mixed & (F.length(value) >= 6), True)
        .when(before.rlike(CHECKSUM) | value.rlike("^[A-Za-z]+$"), False)
    )
    return found.select("before", "value", "after", "path", label.alias("is_secret")).where("is_secret is not null")


@dataclass(frozen=True)
class FindingFilter:
    """The trained forest, and the plain words it looks for inside values. Without labels of both
    kinds there is no forest, and every finding gets the one score that the labels allow."""

    dictionary: list[str]
    model: PipelineModel | None
    score: float = 1.0


def learn_filter(labelled: DataFrame, max_findings: int = 20_000, trees: int = 40, depth: int = 8, words: int = 200) -> FindingFilter:
    """Train on labelled findings: columns before, value, after, path and is_secret, of which
    value and is_secret must be filled in; other rows are left out. At most max_findings
    rows are used, chosen by a hash. If only one label occurs, all findings are judged by it;
    without any, none is taken for a false alarm."""
    rows = labelled.where("value is not null and length(value) > 0 and is_secret is not null")
    rows = rows.select("before", "value", "after", "path", F.col("is_secret").cast("double").alias("label"))
    rows = rows.orderBy(F.xxhash64("value", "before", "after")).limit(max_findings)
    labels = [r.label for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return FindingFilter([], None, *labels)
    around = F.concat_ws(" ", "before", "after", F.when(F.col("label") == 0, F.col("value")))
    common = rows.select(F.explode(F.regexp_extract_all(F.lower(around), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    dictionary = [r.word for r in common.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]
    inputs = [f"f_{name}" for name in _features(dictionary)]
    steps = Pipeline(stages=[
        HashingTF(inputCol="near", outputCol="near_counts", numFeatures=128),
        VectorAssembler(inputCols=[*inputs, "near_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="0.3"),
    ])
    # A copy has no summary of the training, which would tie the forest to this session.
    return FindingFilter(dictionary, steps.fit(_described(rows, dictionary)).copy())


def judge_findings(found: DataFrame, learned: FindingFilter, threshold: float = 0.5) -> DataFrame:
    """Candidates with their score and whether they are taken for secrets."""
    if learned.model is None:
        return found.select("*", F.lit(learned.score).alias("score"), F.lit(learned.score >= threshold).alias("is_secret"))
    scored = learned.model.transform(_described(found, learned.dictionary))
    score = vector_to_array("probability")[1]
    return scored.select(*found.columns, score.alias("score"), (score >= threshold).alias("is_secret"))


def scan_secrets(
    docs: DataFrame, learned: FindingFilter, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """All findings in whole texts, each with its score and whether it is taken for a secret.

    A null or empty text has no findings; a null path counts as empty. A value that occurs
    again is a finding of its own, as its neighbours may differ."""
    return judge_findings(candidates(docs, id_col, text_col, path_col), learned, threshold)
