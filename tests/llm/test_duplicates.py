"""Near-duplicate documents and lines against comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from pricelens.llm.line_dedup import banded_distance, near_lines, repeated_lines, without_repeated_lines
from pricelens.llm.simhash import covering_masks, near_duplicate_groups, near_fingerprints


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_comparison_of_all_pairs(corpus, texts, no_documents):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = _components(prints, links)
    got = near_duplicate_groups(corpus).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (_signed(prints[i]), groups[i]) for i in prints
    }
    assert groups[56] == 54 and groups[52] == 41
    assert near_duplicate_groups(no_documents).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    chance = random.Random(1)
    masks = covering_masks((1 << 64) - 1, 4)
    for _ in range(2000):
        differing = sum(1 << b for b in chance.sample(range(64), 4))
        assert any(not mask & differing for mask in masks)


def test_oversized_buckets_lose_no_link(spark):
    chance = random.Random(2)
    center = chance.getrandbits(64)
    prints = {center} | {center ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 5))) for _ in range(150)}
    values = {_signed(p) for p in prints}
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), 4, bucket_members=40).collect()
    near = [(_signed(a), _signed(b)) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    assert _components(values, links) == _components(values, near)


def test_near_lines_equal_comparison_of_all_pairs(spark):
    chance = random.Random(5)
    lines = set()
    for _ in range(60):
        line = [chance.choice("abé ") for _ in range(chance.randint(10, 24))]
        for _ in range(4):
            lines.add("".join(line).strip() or "x")
            at = chance.randrange(len(line))
            line[at : at + chance.randint(0, 1)] = chance.choice(["", "a", "b", "é"])
    rows = [(str(i).encode(), text) for i, text in enumerate(sorted(lines))]
    table = spark.createDataFrame(rows, "line binary, text string").where("length(text) >= 8").cache()
    pairs = table.toDF("a", "x").crossJoin(table.toDF("b", "y")).where("a < b").withColumn("true", F.levenshtein("x", "y"))
    for edits in (1, 2):
        found = pairs.withColumn("got", banded_distance(F.col("x"), F.col("y"), edits))
        assert found.where((F.col("true") <= edits) != (F.col("got") <= edits)).count() == 0
        expected = {(bytes(r.a), bytes(r.b)) for r in pairs.where(F.col("true") <= edits).collect()}
        got = {tuple(sorted((bytes(r.a), bytes(r.b)))) for r in near_lines(table, edits, 8).collect()}
        assert got == expected and got


def test_repeated_lines_are_taken_out(spark, no_documents):
    page = "This made-up footer ends page 1"
    rows = [
        (1, f"first\n{page}\n\nfirst", "n"), (2, f"{page}\nsecond\n", "n"), (3, page.replace("1", "2"), "n"),
        (4, None, "n"), (5, "", "n"), (None, page, "n"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line string")
    kept = without_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: f"first\n{page}\n", 2: "second\n", 3: "", 4: None, 5: "", None: page,
    }
    assert repeated_lines(no_documents).count() == 0


def test_lines_that_differ_in_a_date_repeat_each_other(spark):
    """Up to three characters may differ; the fourth makes a line of its own."""
    start = "Minutes of the harbour board, taken down on "
    rows = [(i, start + day) for i, day in enumerate(["12 March 2021", "27 March 2021", "27 March 2130", "5 October 1999"])]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.dropped for r in found.collect()} == {1: [0], 2: [0]}


def test_lines_with_an_earlier_near_line_are_dropped(spark):
    """Near copies of a few lines, of all lengths and in chance order, against comparison with every earlier line."""
    chance = random.Random(11)
    lines = []
    for length in range(20, 68, 2):
        line = [chance.choice("abcdefé ") for _ in range(length)]
        for _ in range(8):
            lines.append("x" + "".join(line) + "x")
            for _ in range(chance.randint(1, 3)):
                at = chance.randrange(len(line))
                line[at : at + chance.randint(0, 1)] = chance.choice(["", "a", "b", "é"])
    chance.shuffle(lines)
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").cache()
    pairs = table.toDF("a", "x").crossJoin(table.toDF("b", "y")).where("a < b and levenshtein(x, y) <= 3")
    found = repeated_lines(table)
    assert {r.doc_id for r in found.collect()} == {r.b for r in pairs.select("b").distinct().collect()}


def test_near_copies_are_not_listed_in_pairs(spark):
    """The search for an earlier near line gives a line once, however many near copies it has."""
    rows = [(i, f"This made-up notice was read {i:03} times today") for i in range(300)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == 299
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    compared = [line for line in plan.splitlines() if "Join" in line and "text_a" in line]
    assert compared and all("Join LeftSemi" in line for line in compared)
