"""Source divergence audit: how far the vocabularies of a corpus's sources lie apart, language by language.

Each source of a language keeps its terms as arrays of (term id, count), ascending by id and cut into blocks
of bounded size. For each unordered pair of sources the two arrays of a block meet in one task and are
merged: the shorter is looked up in the longer by galloping, and terms of both, of one and of neither source
are priced. A price is the same both ways, so each pair is merged once.

All shares and values are whole numbers, so results don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.stored import stored
from pricelens.llm.wordspans import ALPHANUMERIC, find_words, text_slices
from pricelens.operators.ranking import rank_within

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: What the shares of a group add up to, apart from rounding.
SHARE_UNIT = 1_000_000_000
#: Occurrences added to each term's own, so that a term that a group lacks has a share too.
ADDED = 2
#: The most terms in one block of a group's array.
BLOCK_TERMS = 1 << 13
_LETTERS = ALPHANUMERIC & ~np.isin(np.arange(256), np.frombuffer(b"0123456789", dtype=np.uint8))


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` holds the distance to each other source of the language, part ``term`` the ``top_terms`` terms
    that set the source apart from its language most, among those that it uses more often. ``rank`` counts from 1
    in each part, by descending value, then ``item``.

    Terms are runs of letters, with A-Z lowered; a language keeps those that ``min_documents`` of its documents
    hold. Null ``lang``, ``source`` or ``text`` count as empty. Repeated rows are documents of their own. A
    source without terms has distances but no terms; other columns are ignored.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms, groups = _kept_terms(texts, min_documents)
    columns = ("lang", "source", "part", "item", "value")
    both = _pair_values(terms, groups).select(*columns).union(_term_values(terms, groups, top_terms).select(*columns))
    ranked = both.withColumn("rank", F.row_number().over(_by_value("lang", "source", "part")))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _by_value(*group: str):
    return Window.partitionBy(*group).orderBy(F.col("value").desc(), "item")


def _kept_terms(texts: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms by source, and the sums that shares need for each source, used or not."""
    counts = stored(
        texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).select("lang", "term", "lang_n")
    numbered = stored(rank_within(kept, "lang", [F.col("term").asc()], rank="id", group_size="n_terms"))
    terms = stored(counts.drop("documents").join(numbered.drop("n_terms"), ["lang", "term"]))
    langs = numbered.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.max("n_terms").alias("n_terms"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    return terms, stored(groups.na.fill(0))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for runs of documents."""
    for part in text_slices(batches):
        words = find_words(part.column("text"), _LETTERS, lower=True)
        if not len(words.starts):
            continue
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts))).astype(np.int64)
        letters = np.ascontiguousarray(words.data[_LETTERS[words.data]])
        spelled = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(letters))
        coded = spelled.dictionary_encode()
        n_terms = len(coded.dictionary)
        lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        # Once per document and term, then once per group and term.
        held, times = np.unique(words.row_of_word() * n_terms + coded.indices.to_numpy(), return_counts=True)
        keys, which, documents = np.unique(
            group[held // n_terms] * n_terms + held % n_terms, return_inverse=True, return_counts=True
        )
        group, term = keys // n_terms, keys % n_terms
        yield pa.RecordBatch.from_pydict({
            "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
            "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
            "term": coded.dictionary.take(pa.array(term)).cast(pa.string()),
            "n": np.bincount(which, weights=times).astype(np.int64),
            "documents": documents,
        })


def _term_values(terms: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """The terms that each source uses more often than its language, with the highest values."""
    priced = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _share(F.col("n"), "total").alias("p"), _share(F.col("lang_n"), "lang_total").alias("q"),
    )
    valued = priced.where("p > q").withColumn("value", _value())
    return valued.withColumn("place", F.row_number().over(_by_value("lang", "source"))).where(F.col("place") <= top_terms)


def _value() -> Column:
    """How much the shares ``p`` and ``q`` of one term add to the distance of their groups."""
    gap = F.col("p") - F.col("q")
    return F.call_function("div", gap * gap, F.col("p") + F.col("q"))


def _share(n: Column, total: str) -> Column:
    """A term's share of its group, from 1 to ``SHARE_UNIT`` + 1; decimals, as products exceed 64 bits."""
    scaled = (n + ADDED).cast("decimal(20,0)") * F.lit(SHARE_UNIT)
    return F.call_function("div", scaled, (F.col(total) + ADDED * F.col("n_terms")).cast("decimal(20,0)")) + 1


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance between any two sources of a language, for both of them."""
    blocks = terms.groupBy("lang", "source", F.floor(F.col("id") / BLOCK_TERMS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms")
    )
    low = groups.select("lang", "n_terms", F.col("source").alias("low"), F.col("total").alias("low_total"))
    high = groups.select("lang", F.col("source").alias("high"), F.col("total").alias("high_total"))
    # As many rows as the result has: two sources of one language each.
    pairs = low.join(high, "lang").where("low < high")
    sides = pairs.select("*", F.explode(F.array("low", "high")).alias("source"))
    is_low = F.col("source") == F.col("low")
    met = sides.join(blocks, ["lang", "source"]).groupBy("lang", "low", "high", "block").agg(
        *[F.first(c).alias(c) for c in ("low_total", "high_total", "n_terms")],
        F.first(F.when(is_low, F.col("terms")), ignorenulls=True).alias("low_terms"),
        F.first(F.when(~is_low, F.col("terms")), ignorenulls=True).alias("high_terms"),
    )
    merged = met.drop("block").mapInArrow(_merge_blocks, "lang string, low string, high string, held long, value long")
    held = merged.groupBy("lang", "low", "high").agg(F.sum("held").alias("held"), F.sum("value").alias("value"))
    absent = [_share(F.lit(0), total).alias(share) for share, total in (("p", "low_total"), ("q", "high_total"))]
    priced = pairs.where("n_terms > 0").select("lang", "low", "high", "n_terms", *absent)
    known = priced.join(held, ["lang", "low", "high"], "left").na.fill(0).select(
        "lang", "low", "high", (F.col("value") + (F.col("n_terms") - F.col("held")) * _value()).alias("value")
    )
    both_ways = F.array(*[
        F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("low", "high"), ("high", "low"))
    ])
    return known.union(pairs.where("n_terms = 0").select("lang", "low", "high", F.lit(0))).select(
        "lang", F.inline(both_ways), F.lit("pair").alias("part"), "value"
    )


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a pair: how many terms either source has, and what they add to the distance."""
    for batch in batches:
        sides = [
            zip(*_arrays(batch.column(f"{side}_terms")), batch.column(f"{side}_total").to_pylist())
            for side in ("low", "high")
        ]
        merged = [
            merged_value(low, high, n_terms)
            for low, high, n_terms in zip(*sides, batch.column("n_terms").to_pylist())
        ]
        names = ["lang", "low", "high"]
        held, value = (pa.array(column, pa.int64()) for column in zip(*merged)) if merged else ([], [])
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in names} | {"held": held, "value": value})


def _arrays(terms: pa.ListArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids and the counts of each row; none for a null row."""
    rows = [terms[i].values for i in range(len(terms))]
    return tuple(
        [np.zeros(0, dtype=np.int64) if row is None else row.field(name).to_numpy() for row in rows] for name in ("id", "n")
    )


def merged_value(low: tuple, high: tuple, n_terms: int) -> tuple[int, int]:
    """The number of terms that ``low`` or ``high`` holds, and the sum of their values.

    Each side is its ascending term ids, their counts, and the total count of its source.
    """
    if len(low[0]) > len(high[0]):
        low, high = high, low
    (few, few_n, few_total), (many, many_n, many_total) = low, high
    p, q = shares(few_n, few_total, n_terms), shares(many_n, many_total, n_terms)
    absent_p, absent_q = (shares(np.zeros(1, dtype=np.int64), total, n_terms)[0] for total in (few_total, many_total))
    at = gallop(many, few)
    shared = many[at] == few if len(many) else np.zeros(0, dtype=bool)
    facing = np.full(len(few), absent_q)
    facing[shared] = q[at[shared]]
    alone = np.ones(len(many), dtype=bool)
    alone[at[shared]] = False
    value = _values(p, facing).sum() + _values(q[alone], absent_p).sum()
    return len(few) + int(alone.sum()), int(value)


def _values(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """As :func:`_share`, by long division in steps that stay within 64 bits."""
    share, rest = np.zeros_like(counts), counts + ADDED
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + ADDED * n_terms)
        share = share * 1000 + digits
    return share + 1


def gallop(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of the first of ``ids`` that isn't below each of ``wanted``, or the last place; both ascend.

    Every search begins where an even spread would put it, doubles its step until it has passed the wanted
    id, and halves the stretch in between. Sources of one language share most terms, so few steps are needed.
    """
    last = max(len(ids) - 1, 0)
    low = np.minimum(np.arange(len(wanted)) * len(ids) // max(len(wanted), 1), last)
    high, step = low.copy(), 1
    while len(ids) and (back := np.flatnonzero((ids[low] > wanted) & (low > 0))).size:
        high[back] = low[back]
        low[back] = np.maximum(low[back] - step, 0)
        step *= 2
    step = 1
    while len(ids) and (on := np.flatnonzero((ids[high] < wanted) & (high < last))).size:
        low[on] = high[on]
        high[on] = np.minimum(high[on] + step, last)
        step *= 2
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        below = ids[middle] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low
