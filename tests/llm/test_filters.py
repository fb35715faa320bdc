"""Quality rules, licenses, URLs and toxicity."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from re import _constants as tokens, _parser as parser

from pyspark.sql import functions as F

from pricelens.llm.licenses import gate, license_scan, signature_rules
from pricelens.llm.quality_rules import judged_documents, kept_documents, text_statistics
from pricelens.llm.toxicity import toxicity_scores, train_toxicity
from pricelens.llm.url_templates import UrlRule, judged_urls

LABELS = "doc_id long, quality int, toxic int"


def test_statistics_equal_plain_counts(corpus, texts):
    expected = {}
    for doc_id, text in texts.items():
        words, runs, seen, copies = (text or "").split(), defaultdict(list), set(), 0
        for i in range(len(words) - 2):
            runs[tuple(words[i : i + 3])].append(i)
        covered = {j for places in runs.values() if len(places) > 1 for i in places for j in range(i, i + 3)}
        for line in filter(str.strip, (text or "").split("\n")):
            copies += line in seen
            seen.add(line)
        expected[doc_id] = (len(words), sum(map(len, words)), copies, len(covered))
    got = text_statistics(corpus, ["doc_id"]).collect()
    assert {r.row.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got} == expected


def test_rules_reject_what_the_labels_mark(spark, no_documents):
    chance = random.Random(4)
    prose = lambda: " ".join("".join(chance.choice("abcdef") for _ in range(5)) for _ in range(80))
    rows = [(i, prose().upper() if i % 4 == 0 else prose()) for i in range(400)] + [(None, None), (900, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)] + [(301, None, None)], LABELS)
    kept = {r.doc_id for r in kept_documents(documents, labels).collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert judged_documents(documents, labels.limit(0), ["doc_id"]).where("rule is not null").count() == 0
    assert kept_documents(no_documents, labels).count() == 0


def test_licenses_and_phrases(spark, no_documents):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. MIT License"), (2, None), (3, ""),
        (4, "mit Lizenz und mit dem Rad"), (5, "SPDX-License-Identifier: MPL-2.0"), (6, "mit license mit license"),
        (7, "GPLv3, the modified BSD and Creative Commons Attribution 4.0"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan(documents, {"mit license": "mit"}).collect()}
    labels = {i: [d.label for d in r.detections] for i, r in found.items()}
    assert labels == {1: ["apache-2.0", "mit"], 2: [], 3: [], 4: [], 5: ["mpl-2.0"], 6: ["mit", "mit"],
                      7: ["gpl-3.0", "bsd-3-clause", "cc-by"]}
    places = {i: tuple(r.phrase_places[0])[1:] for i, r in found.items()}
    assert places[1] == (1, 8, 8) and places[6] == (2, 0, 2) and places[4] == (0, None, None)
    assert found[2].n_words == 0 and found[4].n_words == 6
    assert license_scan(no_documents, {"mit license": "mit"}).count() == 0
    assert len(signature_rules()) > 200


def test_common_wordings_name_their_license(spark):
    wordings = {
        "BSD 3-Clause License": "bsd-3-clause", "BSD 2-Clause": "bsd-2-clause", "BSD License": "bsd", "License: MIT": "mit",
        "License: Apache-2.0": "apache-2.0", "License: BSD-3-Clause": "bsd-3-clause", "License: EPL-2.0": "epl-2.0",
        "Apache License v2.0": "apache-2.0", "Apache 2.0 license": "apache-2.0", "the Apache License": "apache",
        "MPL 2.0": "mpl-2.0", "LGPL v2.1": "lgpl-2.1", "LGPLv2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3.0", "LGPL 2.0": "lgpl-2.0",
        "licensed under the GPL": "gpl", "GPL2": "gpl-2.0", "GPL v3": "gpl-3.0", "GPLv3+": "gpl-3.0", "AGPLv3": "agpl-3.0",
        "released under MIT": "mit", "GNU Lesser General Public License": "lgpl", "GNU Affero General Public License v3": "agpl-3.0",
        "Eine License mit dem Apache auf BSD": None, "Use is governed by the Apache 2.0": "apache-2.0", "covered by MIT": "mit",
        "All rights reserved": None,
    }
    documents = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections} for r in license_scan(documents, {"mit license": "mit"}).collect()}
    assert {w: found[i] for i, w in enumerate(wordings)} == {w: {label} - {None} for w, label in wordings.items()}


def _shortest(pattern) -> str:
    """A text that the expression matches: first branches, and no more repeats than needed."""
    text = ""
    for kind, value in pattern:
        if kind is tokens.LITERAL:
            text += chr(value)
        elif kind is tokens.SUBPATTERN:
            text += _shortest(value[-1])
        elif kind is tokens.BRANCH:
            text += _shortest(value[1][0])
        elif kind is tokens.MAX_REPEAT:
            text += _shortest(value[2]) * value[0]
        elif kind is tokens.IN:
            text += "4" if value[0][0] is tokens.CATEGORY else chr(value[0][1])
        elif kind not in (tokens.ASSERT, tokens.ASSERT_NOT):
            raise ValueError(kind)
    return text


def test_every_rule_passes_the_gate(spark):
    rules = signature_rules()
    examples = [_shortest(parser.parse(rule.words)) + " " for rule in rules]
    assert all(re.search(rule.words, example) for rule, example in zip(rules, examples))
    assert not [example for example in examples if not re.search(gate(), example)]


def test_licenses_in_odd_rows(spark):
    """Repeated rows, clashing column names, and a text with very many matches."""
    rows = [(1, "the MIT License " * 100_000, 5, "x"), (2, "the mpl 2.0", 5, "x"), (2, "the mpl 2.0", 5, "x"), (None, "GPL", 5, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, label string")
    found = license_scan(documents, {"mit license": "mit"}).collect()
    assert sorted((r.doc_id or 0, len(r.detections), r.detections[0].label) for r in found) == [
        (0, 1, "gpl"), (1, 100_000, "mit"), (2, 1, "mpl-2.0"), (2, 1, "mpl-2.0")
    ]
    assert next(r for r in found if r.doc_id == 1).detections[-1].stop == 16 * 100_000


def test_urls_follow_rules_and_then_templates(spark):
    rules = [UrlRule("block", "a.example", "/ads/"), UrlRule("allow", "a.example", "/ads/ok/")]
    urls = [f"http://x.a.example/ads/{i}?q" for i in range(40)] + [
        "http://x.A.example/ads/ok/1", "http://x.a.example/ads", "https://x.a.example/news/1#t", "nothing", None, "http://ba.example/ads/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, rules).collect()}
    assert got[0] == ("x.a.example", "/ads/0", "a.example/ads/", "block")
    assert got[40] == ("x.a.example", "/ads/ok/1", "a.example/ads/ok/", "allow")
    assert got[42][2:] == (None, "allow") and got[45] == ("ba.example", "/ads/1", None, "allow")
    assert got[43] == got[44] == ("", "", None, "allow")
    assert judged_urls(pages.limit(0), rules).count() == 0


def test_toxicity_of_unseen_documents(spark, no_documents):
    chance = random.Random(6)
    prose = lambda: ["".join(chance.choice("abcdef") for _ in range(3)) for _ in range(60)]
    rows = [(i, " ".join(prose() + ["zorgle"] * (i % 5 == 0))) for i in range(900)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)] + [(None, 1, 1), (700, 1, None)], LABELS)
    scores = {r.doc_id: r.score for r in toxicity_scores(documents, train_toxicity(documents, labels)).collect()}
    right = sum((scores[i] >= 0.3) == (i % 5 == 0) for i in range(600, 900))
    assert right >= 290 and scores[900] == scores[901] < 0.3
    untrained = train_toxicity(documents, labels.limit(0))
    assert toxicity_scores(documents, untrained).select(F.min("score"), F.max("score")).first() == (0.5, 0.5)
    assert toxicity_scores(no_documents, untrained).count() == 0
