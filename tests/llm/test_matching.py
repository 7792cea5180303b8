"""Operators that compare texts, against plain brute-force versions on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanwise.functions.components import connected_components
from scanwise.llm import near_duplicates
from scanwise.llm.common import stored
from scanwise.llm.contamination import find_contamination
from scanwise.llm.lines import Lines, _may_be_near, drop_repeated_lines, find_repeated_lines, within_edits
from scanwise.llm.near_duplicates import group_near_duplicates
from scanwise.llm.repeats import find_repeated_bytes

WORDS = [a + b for a in ("ka", "lo", "mi", "ÉT", "su", "Ra") for b in ("n", "ta", "vé", "r", "xi")]


def made_up_texts(seed: int, count: int = 60) -> list[tuple[int, str | None]]:
    """Random texts, then copies with a few changed words, joined parts, and odd rows."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 90))) for _ in range(count)]
    for _ in range(count):
        words = draw.choice(texts).split(" ")
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
        texts.append(draw.choice(texts)[:200] + "\n" + draw.choice(texts))
    rows = list(enumerate([*texts, None, "", " \n ", "a", "a a a a " * 40]))
    draw.shuffle(rows)
    return rows


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def leaders(nodes, links):
    """The smallest node that each node can reach."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == leaders({n for link in links for n in link}, links)


def test_near_duplicates_match_brute_force(documents):
    rows = made_up_texts(1)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = leaders(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(*rows)).collect()}
    assert found == {i: (len(sets[i]), groups[i]) for i in sets}


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(documents, monkeypatch):
    """Copies with two words changed are linked only if changes lie close together, so no copy
    is linked with most others."""
    draw, sets, rows, compared = random.Random(4), {}, [], []
    for i in range(400):
        words = [f"w{k}" for k in range(150)]
        for k in draw.sample(range(150), 2):
            words[k] = f"other{i}"
        rows.append((i, " ".join(words)))
        sets[i] = {tuple(words[k : k + 5]) for k in range(146)}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]

    def counted(df, name):
        made = stored(df, name)
        compared.append(made.count() if name == "candidate-pairs" else 0)
        return made

    monkeypatch.setattr(near_duplicates, "stored", counted)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(documents(*rows)).collect()}
    assert found == leaders(sets, links)
    assert sum(compared) < len(links) / 2


def test_long_near_copies_are_linked_and_half_copies_are_not(documents):
    words = [f"w{i}" for i in range(2000)]
    near = [*words[:1000], "other", *words[1001:]]
    half = [*words[:1000], *(f"v{i}" for i in range(1000))]
    texts = [" ".join(some) for some in (words, half, near)]
    found = {r.doc_id: r.component_id for r in group_near_duplicates(documents(*enumerate(texts))).collect()}
    assert found == {0: 0, 1: 1, 2: 0}


def test_contamination_matches_brute_force(spark, documents):
    rows = made_up_texts(2)
    items = [(i, t) for i, t in made_up_texts(2)[:25]] + [(900, "KAN lota"), (901, None), (None, "kan"), (902, "!!")]
    runs: dict[tuple, set] = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size and item is not None else ():
            runs.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    expected = {}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hit, leaked = set(), set()
        for size in {len(r) for r in runs}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in runs:
                    hit |= set(range(k, k + size))
                    leaked |= runs[tuple(words[k : k + size])]
        expected[i] = len(words), len(hit), sorted(leaked)
    found = find_contamination(documents(*rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_repeated_bytes_match_brute_force(documents):
    rows = made_up_texts(3)
    first, expected = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        expected[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))
    found = find_repeated_bytes(documents(*rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed)) for r in found} == expected


def edit_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_different_strings_around_a_common_one_are_kept(documents):
    # Made-up strings around a common middle part; half of the bits of their hashes are equal.
    texts = ["baqpdefcskbljbwbziweemdspyqxqluzfntoextxsbbryiebre", "jimgwfltheeljbwbziweemdspyqxqluzfntoelbjelqshvipks"]
    found = find_repeated_bytes(documents(*enumerate(texts)).repartition(2, "doc_id"))
    assert [r.n_removed for r in found.collect()] == [0, 0]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_distance_in_a_band(edits):
    draw = random.Random(edits)
    a = [bytes(draw.choices(b"ab", k=draw.randint(0, 12))) for _ in range(1500)]
    b = [x[: draw.randint(0, 12)] + bytes(draw.choices(b"ab", k=draw.randint(0, 3))) for x in a]
    assert within_edits(a, b, edits).tolist() == [edit_distance(x, y) <= edits for x, y in zip(a, b)]


def test_repeated_lines_match_brute_force(documents):
    rows = made_up_texts(4, 25)
    filled = [(i, k, line.encode()) for i, t in rows for k, line in enumerate((t or "").split("\n")) if line.strip() or len(line) >= 30]
    texts = sorted({x[2] for x in filled})
    pairs = [(a, b) for a, b in combinations(texts, 2) if min(len(a), len(b)) >= 30 and abs(len(a) - len(b)) <= 2]
    near = within_edits([a for a, _ in pairs], [b for _, b in pairs], 2)
    groups = leaders(texts, [p for p, close in zip(pairs, near) if close])
    met, expected = set(), {i: [] for i, _ in rows}
    for i, k, line in sorted(filled):
        expected[i] += [k] if groups[line] in met else []
        met.add(groups[line])
    found = find_repeated_lines(documents(*rows))
    assert {r.doc_id: r.repeated for r in found.collect()} == expected


def test_parities_rule_out_copies_with_more_edits_and_no_near_ones(spark):
    """The lines are made up: copies of one line with a few replaced, left out or added bytes."""
    draw, rows = random.Random(4), []
    base = " ".join(draw.choices(WORDS, k=60)).encode()
    for edits in [0, 1, 2] * 100 + [8] * 100:
        line = bytearray(base)
        for _ in range(edits):
            at = draw.randrange(len(line))
            line[at : at + draw.randint(0, 1)] = draw.choice([b"", b"e", b"n", b"t"])
        rows.append((edits, bytes(line)))
    data = b"\n".join(line for _, line in [(0, base), *rows])
    ends = np.cumsum([len(base) + 1, *(len(line) + 1 for _, line in rows)]) - 1
    lines = Lines(pa.array(["a"]))
    lines.data = np.frombuffer(data, np.uint8)
    found = lines.parities(np.append(0, ends[:-1] + 1), ends).view(np.int64).tolist()
    pairs = spark.createDataFrame([(n, found[0], other) for (n, _), other in zip(rows, found[1:])], "n int, a array<long>, b array<long>")
    pairs = pairs.select("n", F.struct(F.col("a").alias("parities")).alias("a"), F.struct(F.col("b").alias("parities")).alias("b"))
    may = [(r.n, r.may) for r in pairs.select("n", _may_be_near(2).alias("may")).collect()]
    assert all(near for n, near in may if n <= 2)
    assert sum(near for n, near in may if n == 8) < 10


def test_short_lines_go_only_if_they_are_exact_copies(documents):
    docs = documents((1, "All rights reserved.\n\n \nx"), (2, "a\n\n \nAll rights reserved."), (3, "All rights reserved!\nx"))
    assert {r.doc_id: r.repeated for r in find_repeated_lines(docs).collect()} == {1: [], 2: [3], 3: [1]}


def test_dropping_lines_leaves_other_documents_alone(documents):
    line = "This made-up notice stands in many files."
    docs = documents((1, f"one\n{line}"), (2, f"{line}\ntwo"), (3, line), (4, None), (5, ""), (6, "six"))
    kept = drop_repeated_lines(docs, find_repeated_lines(docs))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"one\n{line}", 2: "two", 4: None, 5: "", 6: "six"}


@pytest.mark.parametrize("operator", [group_near_duplicates, find_repeated_bytes, find_repeated_lines])
def test_empty_table_null_ids_and_columns_with_taken_names(documents, operator):
    assert operator(documents((1, "x")).limit(0)).count() == 0
    odd = documents((None, "a b c d e f"), (1, None), (1, None)).withColumns({n: F.lit(0) for n in ("id", "node", "line", "mark", "made", "row")})
    assert operator(odd).count() == 3
