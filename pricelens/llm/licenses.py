"""License detection with ordered signature rules.

Texts are reduced to lower-case words with one space between them, so a rule is a regular expression over
words. Every rule has a keyword that must be among a text's words before its expression is tried, and a
priority. Where detections overlap, one that lies inside another of the same or a higher priority is
dropped: "apache license version 2 0" hides the "apache license" within it. Texts are searched where they
are read; only the places of matches are sorted and compared, as rows of their own, so a text may hold any
number of them.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.stored import stored

#: label, keyword, SPDX identifier as words, and how the license is named in running text.
LICENSES = (
    ("apache-1.1", "apache", "apache 1 1", r"apache (?:software )?license (?:version )?1 1"),
    ("apache-2.0", "apache", "apache 2 0", r"apache (?:software )?license (?:version )?2(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic 2 0", r"artistic license (?:version )?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", r"(?:2 clause|two clause|simplified) bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", r"(?:3 clause|three clause|new|modified|revised) bsd(?: license)?"),
    ("bsl-1.0", "boost", "bsl 1 0", r"boost software license(?: version)?(?: 1 0)?"),
    ("cc0-1.0", "cc0", "cc0 1 0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by 4 0", r"cc by(?! (?:nc|nd|sa))(?: \d 0)?"),
    ("cc-by-nc", "cc", "cc by nc 4 0", r"cc by nc(?! (?:nd|sa))(?: \d 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd 4 0", r"cc by nc nd(?: \d 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa 4 0", r"cc by nc sa(?: \d 0)?"),
    ("cc-by-nd", "cc", "cc by nd 4 0", r"cc by nd(?: \d 0)?"),
    ("cc-by-sa", "cc", "cc by sa 4 0", r"cc by sa(?: \d 0)?"),
    ("cc-by", "creative", "cc by 3 0", r"creative commons attribution(?! (?:non|no|share))(?: \d 0)?"),
    ("cc-by-nc", "creative", "cc by nc 3 0", r"creative commons attribution non ?commercial(?! (?:no|share))(?: \d 0)?"),
    ("cc-by-nd", "creative", "cc by nd 3 0", r"creative commons attribution no ?deriv(?:ative)?s?(?: \d 0)?"),
    ("cc-by-sa", "creative", "cc by sa 3 0", r"creative commons attribution share ?alike(?: \d 0)?"),
    ("cddl-1.0", "cddl", "cddl 1 0", r"(?:common development and distribution license )?cddl(?: version)?(?: 1 0)?"),
    ("epl-1.0", "eclipse", "epl 1 0", r"eclipse public license (?:version |v )?1(?: 0)?"),
    ("epl-2.0", "eclipse", "epl 2 0", r"eclipse public license (?:version |v )?2(?: 0)?"),
    ("eupl-1.2", "eupl", "eupl 1 2", r"eupl(?: version)?(?: 1 2)?"),
    ("gfdl-1.3", "documentation", "gfdl 1 3", r"(?:gnu )?free documentation license(?: version)?(?: 1 3)?"),
    ("agpl-3.0", "affero", "agpl 3 0", r"(?:gnu )?affero general public license(?: version)?(?: 3)?(?: 0)?"),
    ("gpl-2.0", "general", "gpl 2 0", r"(?:gnu )?general public license (?:version |v )?2(?: 0)?"),
    ("gpl-3.0", "general", "gpl 3 0", r"(?:gnu )?general public license (?:version |v )?3(?: 0)?"),
    ("gpl-2.0", "gpl", "gpl 2 0 only", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "gpl 3 0 only", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "gplv2", "gpl 2 0 or later", r"(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "gpl 3 0 or later", r"(?:gnu )?gplv3"),
    ("isc", "isc", "isc", r"isc license"),
    ("lgpl-2.1", "lesser", "lgpl 2 1", r"(?:gnu )?lesser general public license (?:version |v )?2(?: 1)?"),
    ("lgpl-3.0", "lesser", "lgpl 3 0", r"(?:gnu )?lesser general public license (?:version |v )?3(?: 0)?"),
    ("mit", "mit", "mit", r"mit license"),
    ("mpl-1.1", "mozilla", "mpl 1 1", r"mozilla public license (?:version |v )?1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", r"mozilla public license (?:version |v )?2(?: 0)?"),
    ("ofl-1.1", "sil", "ofl 1 1", r"sil open font license(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "database", "odbl 1 0", r"open (?:data commons open )?database license(?: version)?(?: 1 0)?"),
    ("python-2.0", "python", "python 2 0", r"python software foundation license(?: version)?(?: 2)?"),
    ("unlicense", "unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? license"),
)

#: Short and unversioned names that stand for a license anywhere: label, keyword, words.
SHORT_NAMES = (
    ("apache-2.0", "apache", r"apache (?:software )?(?:license (?:version |v ?)?2(?: 0)?|(?:version |v ?)?2(?: 0)? license)"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: license)?"),
    ("bsd", "bsd", r"bsd (?:style )?license"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-1.1", "mpl", r"mpl (?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl", r"mpl (?:version |v ?)?2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?2 0"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?2(?: 1)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl (?:version |v ?)?3(?: 0)?"),
    # Joined forms are words of their own, so each is its own keyword.
    *((label, f"{name}{v}{label[-3]}", rf"(?:gnu )?{name}{v}{label[-3]}(?: {label[-1]})?")
      for name, label in (("gpl", "gpl-2.0"), ("gpl", "gpl-3.0"), ("lgpl", "lgpl-2.1"), ("lgpl", "lgpl-3.0"),
                          ("agpl", "agpl-3.0"), ("mpl", "mpl-2.0"))
      for v in ("", "v")),
)

#: Names that are ordinary words, or names of something else, unless a sentence is about a license.
NAMES_IN_SENTENCES = (
    ("apache-2.0", "apache", r"apache (?:version |v ?)?2(?: 0)?"),
    ("apache", "apache", r"apache"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mit", "mit", r"mit(?! (?:de[mnrs]|ein\w*|und|oder) )"),
    ("zlib", "zlib", r"zlib"),
)

#: How a text refers to a license: priority, confidence, a keyword if it isn't the license's, and the words.
REFERENCES = (
    (3, 1.0, "spdx", r"spdx license identifier {spdx}"),
    (3, 0.95, None, r"(?:licensed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (3, 0.9, None, r"(?:subject to|governed by|covered by|permitted by|in accordance with) (?:the )?(?:terms of )?(?:the )?{name}"),
    (3, 0.9, None, r"(?:use|used|copied|redistributed|modified) (?:it |this )?under (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, 0.8, None, r"license[sd]? {name}"),
    (1, 0.6, None, r"{name}"),
)

#: Signatures of license texts that need not name their license: label, keyword, words.
PASSAGES = (
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
)

#: Words of which every rule needs one, but for names that count only in a sentence about a license.
_TELLING = (
    r"\w*licen[sc]\w*|spdx|permission|redistribution|domain|bsd|cc|cc0|cddl|creative|eupl|[al]?gpl(?:v?[23])?"
    r"|mpl(?:v?2)?|wtfpl"
)
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = "struct<start:long,stop:long,priority:int,confidence:double,label:string>"


class Rule(NamedTuple):
    label: str
    keyword: str
    priority: int
    confidence: float
    words: str


def signature_rules() -> list[Rule]:
    """All rules in order: every way to refer to every license, identifiers after "license", then the passages of license texts."""
    named = [
        Rule(label, own_keyword or keyword, priority, confidence, f" {form.format(name=name, spdx=spdx)}(?= )")
        for (priority, confidence, own_keyword, form), (label, keyword, spdx, name) in product(REFERENCES, LICENSES)
    ]
    named += [
        Rule(label, keyword, priority, confidence, f" {form.format(name=name)}(?= )")
        for priority, confidence, own_keyword, form in REFERENCES if own_keyword is None
        for label, keyword, name in SHORT_NAMES + (NAMES_IN_SENTENCES if form != "{name}" else ())
    ]
    named += [
        Rule(label, spdx.split()[0], 2, 0.8, f" license[sd]? {spdx}(?= )") for label, _, spdx, _ in LICENSES if " " in spdx
    ]
    return named + [Rule(label, keyword, 2, 0.85, f" {words}(?= )") for label, keyword, words in PASSAGES]


def gate() -> str:
    """An expression that any text with a match of :func:`signature_rules` matches too."""
    names = "|".join(sorted({keyword for _, keyword, _ in NAMES_IN_SENTENCES}))
    sentences = [form.format(name=f"(?:{names})") for *_, keyword, form in REFERENCES if keyword is None and form != "{name}"]
    return f" (?:{_TELLING}|{'|'.join(sentences)}) "


def license_scan(documents: DataFrame, phrases: dict[str, str], rules: list[Rule] | None = None) -> DataFrame:
    """Phrases and licenses found in every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII letters, digits and
    non-ASCII characters in lower case. ``phrases`` maps plain phrases of words to labels. Returns
    ``doc_id``, ``n_words``, ``phrase_places`` (per phrase: label, number of places, first and last word),
    and ``detections`` (label, confidence, start and stop in the text of single-spaced words), in text
    order. With ``rules`` of your own, every text is searched for their keywords. A null or empty text has no words and no detections; repeated rows are each scanned.
    """
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), _OTHER, " "), F.lit(" "))
    texts = documents.select("doc_id", spaced.alias("spaced")).select(
        "doc_id", F.regexp_replace("spaced", "^ +| +$", " ").alias("t")
    )
    n_words = F.when(F.length("t") > 1, F.regexp_count("t", F.lit(" ")) - 1).otherwise(0).cast("long")
    texts = texts.select("doc_id", "t", n_words.alias("n_words"))
    found = _matches(F.col("t"), rules or signature_rules())
    places = F.array(*[_places(phrase, label) for phrase, label in phrases.items()])
    searched = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", places.alias("phrase_places"),
        (found if rules else F.when(F.col("t").rlike(gate()), found)).alias("found"),
    ))
    detections = _uncontained(_spans(searched)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "priority", "confidence", "label"))).alias("detections")
    )
    return searched.drop("found").join(detections, "row", "left").select(
        "doc_id", "n_words", "phrase_places", F.coalesce("detections", F.array().cast(f"array<{_SPAN}>")).alias("detections")
    )


def _places(phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` stand one after the other, counted in words."""
    held = F.contains(F.col("t"), F.lit(f" {phrase} "))
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    first = F.when(held, spaces(F.substring_index("t", f" {phrase} ", 1)))
    after = spaces(F.substring_index("t", f" {phrase} ", -1))
    last = F.when(held, F.col("n_words") - after - len(phrase.split()))
    count = F.when(held, F.regexp_count("t", F.lit(f" {phrase}(?= )"))).otherwise(0)
    return F.struct(
        F.lit(label).alias("label"), count.cast("long").alias("places"),
        first.cast("long").alias("first_word"), last.cast("long").alias("last_word"),
    )


def _matches(text: Column, rules: list[Rule]) -> Column:
    """Each rule that matches, with the lengths of its matches and of the text before each of them."""
    table = F.array(*[
        F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.words).alias("words"), F.lit(r.priority).alias("priority"),
                 F.lit(r.confidence).alias("confidence"), F.lit(r.label).alias("label"))
        for r in rules
    ])

    def lengths(rule: Column) -> Column:
        gaps = F.transform(F.split(text, rule["words"], -1), F.length)
        hits = F.transform(F.regexp_extract_all(text, rule["words"], F.lit(0)), F.length)
        return F.struct(
            rule["priority"].alias("priority"), rule["confidence"].alias("confidence"), rule["label"].alias("label"),
            F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit")).alias("steps"),
        )

    present = F.filter(table, lambda rule: F.contains(text, F.concat(F.lit(" "), rule["keyword"], F.lit(" "))))
    return F.filter(F.transform(present, lengths), lambda rule: F.size(rule["steps"]) > 0)


def _spans(searched: DataFrame) -> DataFrame:
    """Every match with its place in the text."""
    rules = searched.select("row", F.posexplode("found").alias("rule", "of"))
    steps = rules.select(
        "row", "rule", "of.priority", "of.confidence", "of.label", F.posexplode("of.steps").alias("number", "step")
    )
    before = Window.partitionBy("row", "rule").orderBy("number")
    stop = F.sum(F.col("step.gap") + F.col("step.hit")).over(before)
    return steps.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("step.hit"))


def _uncontained(spans: DataFrame) -> DataFrame:
    """Leave out spans inside another of at least their priority; of equal spans the first by label stays."""
    earlier = Window.partitionBy("row").orderBy("start", F.desc("stop"), F.desc("priority"), "label", "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # How far spans of each priority or more extend before this one.
    reach = F.array(*[F.max(F.when(F.col("priority") >= p, F.col("stop"))).over(earlier) for p in (1, 2, 3)])
    inside = F.get(reach, F.col("priority") - 1) >= F.col("stop")
    return spans.withColumn("inside", inside).where(~F.coalesce("inside", F.lit(False)))
