"""Document quality by a learned decision list.

A decision list is an ordered set of readable rules such as "capitals > 0.4 and word_length < 9". It is
learnt by sequential covering: a rule grows one threshold at a time while it separates rejected from
accepted examples better, is then pruned on examples it has not seen, and the examples it covers are
taken out before the next rule grows. The result is one Spark conditional expression, so scoring a corpus
is a single pass without a shuffle. Only the statistics of a bounded sample of labelled documents reach
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
MIN_PRECISION = 0.9
MIN_COVERED = 5
THRESHOLDS = 24

_SPACE = r"[\x20\x09-\x0D]+"
_HAS_WORD = r"[^\x20\x09-\x0D]"

#: What rules may look at; each is a share or a mean, so it does not follow a text's length.
FEATURES = ("word_length", "symbols", "dup_lines", "repeats", "capitals", "exclamations", "digits")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


def text_statistics(documents: DataFrame, carried: list[str]) -> DataFrame:
    """The ``carried`` columns of every row as the struct ``row``, and counts of its ``text``.

    Words are separated by ASCII white space. ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words inside runs of three words that the text holds more than once);
    ``n_capitals`` (A-Z), ``n_exclamations`` and ``n_digits``. All are zero for a null or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", _SPACE), lambda w: w != "")
    split = documents.select(F.struct(*carried).alias("row"), text.alias("text")).select("row", "text", words.alias("w"))

    runs = F.transform(
        F.slice("w", 3, F.size("w")),
        lambda third, i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), third).alias("run"), i.alias("at")),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_HAS_WORD))
    counted = split.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "w")).cast("long").alias("word_chars"),
        _characters(r"[^#*$%&|<>]+").alias("n_symbols"),
        _characters(r"[^A-Z]+").alias("n_capitals"),
        _characters(r"[^!]+").alias("n_exclamations"),
        _characters(r"[^0-9]+").alias("n_digits"),
        lines.alias("lines"),
        F.sort_array(runs).alias("runs"),
    )
    # Sorted by hash, a repeated run stands next to its equal; both are referred to by position.
    repeated = F.filter(
        "runs",
        lambda run, i: (run["run"] == F.get("runs", i - 1)["run"]) | (run["run"] == F.get("runs", i + 1)["run"]),
    )
    placed = counted.withColumn("repeated", F.sort_array(F.transform(repeated, lambda run: run["at"])))
    new_words = F.transform(
        "repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)))
    )
    return (
        placed.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0), lambda a, b: a + b).cast("long"))
        .drop("lines", "runs", "repeated")
    )


def base_failed(min_words: int = 50, max_repeats: float = 0.5) -> Column:
    """Whether a text is too short or more than ``max_repeats`` of its words stand in repeated runs."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeats)


def judged_documents(documents: DataFrame, labels: DataFrame, carried: list[str], **learning) -> DataFrame:
    """``text_statistics`` with ``base_failed``, ``rule`` and ``kept`` for every row of ``documents``.

    ``rule`` is the number, from 1, of the first learnt rule that rejects the text, else null; ``kept`` is
    true if neither that nor the base check rejects it. ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad; rows with a null are left out). Without labelled rows of both kinds no rule is learnt.
    """
    rules = learn_rules(documents, labels, **learning)
    rule = F.coalesce(*[F.when(_holds(r), F.lit(i)) for i, r in enumerate(rules, 1)], F.lit(None).cast("int"))
    return (
        text_statistics(documents, carried)
        .withColumn("base_failed", base_failed())
        .withColumn("rule", rule)
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def kept_documents(documents: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """The rows of ``documents`` that ``judged_documents`` keeps, with all their columns.

    The verdict passes through a generator. A plain filter would be pushed below the statistics, which would
    then be computed anew for every element that they compare.
    """
    judged = judged_documents(documents, labels, documents.columns, **learning)
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return kept.where("row is not null").select("row.*")


def learn_rules(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, min_precision: float = MIN_PRECISION
) -> list[list[Condition]]:
    """An ordered list of rules that reject bad texts, from at most ``sample_rows`` labelled ones.

    The sample is drawn by a hash of ``doc_id``, so it is the same in every run.
    """
    marked = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    sample = marked.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = text_statistics(chosen, ["doc_id", "quality"]).select(
        "row.quality", *[_feature(name).alias(name) for name in FEATURES], F.xxhash64("row.doc_id").alias("draw")
    ).orderBy("draw", *FEATURES).collect()
    if not rows:
        return []
    values = np.array([[float(v) for v in row[1:-1]] for row in rows])
    return _cover(values, np.array([row[0] == 0 for row in rows]), min_precision)


def _characters(others: str) -> Column:
    return F.length(F.regexp_replace("text", others, "")).cast("long")


def _feature(name: str) -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / chars,
        "exclamations": F.col("n_exclamations") / words,
        "digits": F.col("n_digits") / chars,
    }[name]


def _holds(rule: list[Condition]) -> Column:
    holds = F.lit(True)
    for c in rule:
        holds = holds & (_feature(c.feature) > c.threshold if c.above else _feature(c.feature) <= c.threshold)
    return holds


def _covered(values: np.ndarray, rule: list[Condition]) -> np.ndarray:
    covered = np.ones(len(values), dtype=bool)
    for c in rule:
        column = values[:, FEATURES.index(c.feature)]
        covered &= column > c.threshold if c.above else column <= c.threshold
    return covered


def _cover(values: np.ndarray, bad: np.ndarray, min_precision: float) -> list[list[Condition]]:
    """Sequential covering: two thirds of the examples grow the rules, one third prunes and tests them."""
    testing = np.arange(len(bad)) % 3 == 2
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    while (left & bad & ~testing).any():
        rule = _grow(values[left & ~testing], bad[left & ~testing])
        rule, precision, covered = _prune(rule, values[left & testing], bad[left & testing])
        if not rule or precision < min_precision or covered < MIN_COVERED:
            break
        rules.append(rule)
        left &= ~_covered(values, rule)
    return rules


def _grow(values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only bad examples are covered."""
    rule: list[Condition] = []
    while len(bad) and not bad.all():
        before, best, gained = np.log2(bad.mean()), None, 1e-9
        for f, name in enumerate(FEATURES):
            for threshold in _thresholds(values[bad, f], values[~bad, f]):
                for above in (True, False):
                    inside = values[:, f] > threshold if above else values[:, f] <= threshold
                    hits = (inside & bad).sum()
                    gain = hits * (np.log2(hits / inside.sum()) - before) if hits else 0.0
                    if gain > gained:
                        best, gained = Condition(name, above, float(threshold)), gain
        if best is None:
            break
        rule.append(best)
        inside = _covered(values, [best])
        values, bad = values[inside], bad[inside]
    return rule


def _thresholds(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Halfway points between neighbouring quantiles of both kinds of examples."""
    steps = np.linspace(0, 1, THRESHOLDS)
    marks = np.unique(np.concatenate((np.quantile(bad, steps), np.quantile(good, steps))))
    return (marks[1:] + marks[:-1]) / 2


def _prune(rule: list[Condition], values: np.ndarray, bad: np.ndarray) -> tuple[list[Condition], float, int]:
    """The beginning of ``rule`` that does best on unseen examples, its smoothed precision and coverage."""
    choices = []
    for length in range(1, len(rule) + 1):
        inside = _covered(values, rule[:length])
        covered, hits = int(inside.sum()), int((inside & bad).sum())
        worth = (2 * hits - covered) / covered if covered else -1.0
        choices.append((worth, -length, (hits + 1) / (covered + 2), covered))
    if not choices:
        return [], 0.0, 0
    _, length, precision, covered = max(choices)
    return rule[:-length], precision, covered
