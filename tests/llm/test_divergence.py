"""Distances between sources against the same sums made in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def _documents():
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("Äb", "x", "THE", "of", "漢") for b in "abcdefghij"]
    rows = []
    for i in range(160):
        lang, source = chance.choice([None, "", "en", "fr"]), chance.choice(["s1", "s2", "s3", None, "s4"])
        text = " ".join(chance.choices(words[: 20 + 10 * (i % 4)], k=chance.randint(0, 60))) + " 12,3"
        rows.append((i, text, lang, source, "x", 1))
    rows += [rows[0]] * 12 + [(500, None, "en", "empty", "x", 1), (501, "alone here", "de", "s1", "x", 1)]
    return rows + [(502, "The " * 30_000, "en", "s1", "x", 1)]


def _expected(rows, min_documents, top_terms):
    counts, held, in_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        lang, source = lang or "", source or ""
        counts[lang, source].update(found)
        in_lang[lang].update(found)
        held[lang].update(set(found))
    kept = {lang: [t for t, n in held[lang].items() if n >= min_documents] for lang in in_lang}

    def shares(count, terms):
        total = sum(count[t] for t in terms)
        return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

    value = lambda p, q: (p - q) ** 2 // (p + q)
    of_source = {group: shares(count, kept[group[0]]) for group, count in counts.items()}
    of_lang = {lang: shares(count, kept[lang]) for lang, count in in_lang.items()}
    result = set()
    for (lang, source), p in of_source.items():
        pairs = [
            (-sum(value(p[t], q[t]) for t in p), other.encode(), other)
            for (its_lang, other), q in of_source.items() if its_lang == lang and other != source
        ]
        terms = [
            (-value(p[t], of_lang[lang][t]), t.encode(), t)
            for t in p if counts[lang, source][t] and p[t] > of_lang[lang][t]
        ]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            result |= {(lang, source, part, item, -v, i) for i, (v, _, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("block_terms", [divergence.BLOCK_TERMS, 7])
def test_values_and_ranks(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rows = _documents()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), 10, 4)
    assert {tuple(r) for r in found.collect()} == _expected(rows, 10, 4)


def test_no_kept_terms_and_no_documents(spark):
    few = spark.createDataFrame(_documents()[:8], SCHEMA)
    found = divergence.source_divergence(few).collect()
    assert found and {(r["part"], r["value"]) for r in found} == {("pair", 0)}
    assert divergence.source_divergence(few.limit(0)).count() == 0


def test_galloping_finds_the_first_id_that_is_not_below():
    chance = np.random.default_rng(2)
    for n, m in ((1, 1), (1, 50), (60, 3), (500, 400), (1000, 7)):
        ids = np.unique(chance.integers(0, 900, n))
        wanted = np.unique(chance.integers(-5, 950, m))
        expected = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
        assert divergence.gallop(ids, wanted).tolist() == expected.tolist()
    assert divergence.gallop(np.zeros(0, dtype=np.int64), np.array([3, 4])).tolist() == [0, 0]


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**14, 3 * 10**15]), 4 * 10**15
    assert divergence.shares(counts, total, 9).tolist() == [1 + 10**9 * (int(n) + 2) // (total + 18) for n in counts]
