"""Line de-duplication with a segment-partition edit join.

A line is dropped if an equal line, or one within a few edits, stands earlier in the corpus. Of the
``max_edits + 1`` segments of a line, one is left whole by ``max_edits`` edits, and it moves by few characters if
its place is counted from the nearer end of the line. So lines are looked up by these segments. Only lines that
share such a key with a different line are compared, by a bit-parallel edit distance that keeps just the diagonal
band in which a small distance can lie. The search for a line ends at the first earlier line that is near: in a
large group of near copies, pairs are neither listed nor counted.

Lines are counted and looked up by digest. Their texts are moved only for the lines to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stored import stored

MAX_EDITS = 3
MIN_CHARS = 20
MARK_BITS = 1 << 27
_HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``dropped``, the numbers (from 0) of lines that repeat an earlier one.

    ``documents`` needs ``doc_id`` and ``text``; only documents with a dropped line have a row. Lines are
    separated by ``\\n`` and come in order of ``doc_id`` and place. Lines without a word are never dropped, nor
    are those of rows with a null ``doc_id``. Lines shorter than ``min_chars`` must be equal. Equal rows with
    one ``doc_id`` are treated as one document.
    """
    lines = _lines(documents)
    places = stored(lines.select("doc_id", "number", "line"))
    classes = stored(
        places.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("places"))
    )
    texts = _comparable_lines(lines.select("line", "text"), max_edits, min_chars)
    alike = _alike_lines(texts, max_edits).join(classes.select("line", "first"), "line")
    later, earlier = _both_sides(stored(alike))
    is_earlier = (F.col("key_a") == F.col("key_b")) & (F.col("first_a") < F.col("first_b"))
    near = later.join(earlier, is_earlier & _is_near(max_edits), "left_semi")
    near = near.select(F.col("line_b").alias("line"), F.lit(True).alias("near")).distinct()
    repeated = classes.join(near, "line", "left").where("near or places > 1")
    dropped = places.join(repeated, "line").where(
        F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "number") != F.col("first"))
    )
    return dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("number")).alias("dropped"))


def without_repeated_lines(documents: DataFrame, **how) -> DataFrame:
    """``documents`` with the lines of ``repeated_lines`` taken out of ``text``; all rows and columns stay."""
    dropped = repeated_lines(documents, **how).withColumnRenamed("doc_id", "of")
    rows = documents.select(F.struct("*").alias("row")).join(dropped, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        _let(lines, lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    )
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``line`` digests whose ``text`` is within ``max_edits`` edits.

    This lists every pair, so its size grows with the square of a group of near copies.
    """
    one, other = _both_sides(stored(_alike_lines(_comparable_lines(lines, max_edits, min_chars), max_edits)))
    same_key = (F.col("key_a") == F.col("key_b")) & (F.col("line_a") < F.col("line_b"))
    found = one.join(other, same_key & _is_near(max_edits))
    return found.select(F.col("line_a").alias("a"), F.col("line_b").alias("b")).distinct()


def _comparable_lines(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``line``, ``text``, ``bits`` and ``keys`` of the different lines that share a lookup key with another one."""
    long_enough = lines.where(F.length("text") >= _shortest(max_edits, min_chars)).withColumn("h", F.xxhash64("line"))
    keys = long_enough.select("h", F.explode(_keys(max_edits, min_chars)).alias("key"))
    shared = keys.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high")
    candidates = stored(_held_by(keys, stored(shared.select("key")), "key").select("h").distinct())
    texts = _held_by(long_enough, candidates, "h").select("line", "text").distinct()
    bits = F.struct(_bits(F.split("text", " ")).alias("words"), _bits(F.split("text", "")).alias("characters"))
    return stored(texts.select("*", bits.alias("bits"), F.array_distinct(_keys(max_edits, min_chars)).alias("keys")))


def _alike_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """``texts`` by lookup ``key``, as far as a different line with this key has nearly the same bits."""
    one, other = _both_sides(texts.select("line", "bits", F.explode("keys").alias("key")))
    # An edit replaces at most one character by another, and two words by one or one by two.
    flipped = lambda of: F.bit_count(F.col(f"bits_a.{of}").bitwiseXOR(F.col(f"bits_b.{of}")))
    alike = (flipped("characters") <= 2 * max_edits) & (flipped("words") <= 3 * max_edits)
    met = one.join(other, (F.col("key_a") == F.col("key_b")) & (F.col("line_a") != F.col("line_b")) & alike, "left_semi")
    return met.select(F.col("line_b").alias("line"), F.col("key_b").alias("key")).join(texts, "line")


def _both_sides(lines: DataFrame) -> list[DataFrame]:
    """``lines`` twice, with ``_b`` and with ``_a`` added to the column names."""
    return [lines.select(*[F.col(c).alias(f"{c}_{side}") for c in lines.columns]) for side in "ba"]


def _is_near(max_edits: int) -> Column:
    """Whether ``text_a`` and ``text_b`` are within ``max_edits`` edits, asked once, at the least key that they share."""
    flipped = F.bit_count(F.col("bits_a.characters").bitwiseXOR(F.col("bits_b.characters")))
    least = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key_a")
    return F.when((flipped <= 2 * max_edits) & least, _differing_distance(max_edits) <= max_edits).otherwise(False)


def _held_by(rows: DataFrame, few: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column``, a 64-bit hash, stands in ``few``, which holds each hash once.

    Tasks leave out most others before the join, by a table with a bit for each hash in ``few``. It takes 16 MB at
    most; the fuller it is, the more rows are shuffled in vain.
    """
    # Positions in a bitmap count from 0, in blocks that are numbered from 1.
    place = F.pmod(F.col(column), F.lit(MARK_BITS)) + 1
    block, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = few.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(at).alias("_marks"))
    byte = F.ascii(F.decode(F.substring("_marks", F.call_function("div", at, F.lit(8)).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    marked = rows.withColumn("_block", block).join(F.broadcast(marks), "_block")
    seem_held = marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)
    # A semi-join would be planned ahead of the table, and shuffle all rows.
    return seem_held.join(few, column)


def _bits(items: Column) -> Column:
    """64 bits, of which each item of an array flips one chosen by its hash."""
    bit = lambda item: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(item), F.lit(64)))
    return F.aggregate(items, F.lit(0).cast("long"), lambda bits, item: bits.bitwiseXOR(bit(item)))


def _differing_distance(max_edits: int) -> Column:
    """``banded_distance`` of ``text_a`` and ``text_b``, run only from their first to their last difference."""
    pair = F.struct(
        F.col("text_a").alias("a"), F.col("text_b").alias("b"), _common_start(F.col("text_a"), F.col("text_b")).alias("same")
    )
    rest = lambda text, same: F.substring(text, F.greatest(same - max_edits, F.lit(0)) + 1, F.length(text))
    tails = lambda p: F.struct(F.reverse(rest(p["a"], p["same"])).alias("a"), F.reverse(rest(p["b"], p["same"])).alias("b"))
    middle = lambda p: _let(
        F.struct(p["a"].alias("a"), p["b"].alias("b"), _common_start(p["a"], p["b"]).alias("same")),
        lambda q: banded_distance(rest(q["a"], q["same"]), rest(q["b"], q["same"]), max_edits),
    )
    return _let(pair, lambda p: _let(tails(p), middle))


def _common_start(a: Column, b: Column) -> Column:
    """How many characters two texts have in common at their start, found by steps of halving length."""
    shorter = F.least(F.length(a), F.length(b))
    steps = F.sequence(F.length(F.bin(shorter)) - 1, F.lit(0), F.lit(-1))

    def longer(same: Column, step: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), step)
        equal = F.substring(a, same + 1, size) == F.substring(b, same + 1, size)
        return F.when((same + size <= shorter) & equal, same + size).otherwise(same)

    return F.aggregate(steps, F.lit(0), longer)


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Edit distance of two texts if it is at most ``max_edits``, else some larger number.

    One number holds the band of ``2 * max_edits + 1`` cells around the diagonal as vertical differences; a
    character of ``b`` moves the whole band by a few bit operations. Texts need more than ``max_edits``
    characters.
    """
    width, top = 2 * max_edits + 1, 1 << (2 * max_edits)
    band = (1 << width) - 1
    flip = lambda bits: bits.bitwiseXOR(F.lit(band))

    def distance(pair: Column) -> Column:
        def step(state: Column, j: Column) -> Column:
            matches = F.lit(0)
            for d in range(width):
                same = F.get(pair["a"], j + (d - max_edits)) == F.get(pair["b"], j)
                matches = matches + F.when(same, F.lit(1 << d)).otherwise(0)
            return _let(
                F.struct(matches.alias("x"), state["up"].alias("up"), state["down"].alias("down")),
                lambda s: _let(
                    (s["x"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(s["x"]).bitwiseOR(s["down"]).bitwiseAND(band),
                    lambda level: moved(state, s["up"], s["down"], level, j),
                ),
            )

        def moved(state: Column, up: Column, down: Column, level: Column, j: Column) -> Column:
            right_up = down.bitwiseOR(flip(level.bitwiseOR(up)))
            right_down = level.bitwiseAND(up)
            lower = F.shiftright(level, 1)
            # The distance is followed down the edge of the band to the end of a, then along its last row.
            past = j - (F.size(pair["a"]) - max_edits)
            at = F.element_at(F.array(*[F.lit(top >> (i + 1)) for i in range(width)]), F.greatest(past, F.lit(0)) + 1)
            change = F.when(past < 0, F.when(level.bitwiseAND(top) == 0, 1).otherwise(0)).otherwise(
                F.when(right_up.bitwiseAND(at) != 0, 1).otherwise(0) - F.when(right_down.bitwiseAND(at) != 0, 1).otherwise(0)
            )
            return F.struct(
                right_down.bitwiseOR(flip(lower.bitwiseOR(right_up))).alias("up"),
                lower.bitwiseAND(right_up).alias("down"),
                (state["edits"] + change).alias("edits"),
            )

        start = F.struct(F.lit(band & ~((1 << max_edits) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(max_edits).alias("edits"))
        return F.aggregate(F.sequence(F.lit(0), F.size(pair["b"]) - 1), start, step, lambda state: state["edits"])

    characters = F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    return F.when(F.abs(F.length(a) - F.length(b)) > max_edits, max_edits + 1).otherwise(_let(characters, distance))


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and use it several times within an expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(documents: DataFrame) -> DataFrame:
    split = documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "text"))
    return split.where(F.col("text").rlike(_HAS_WORD)).withColumn("line", F.unhex(F.md5("text")))


def _shortest(max_edits: int, min_chars: int) -> int:
    """Characters that a line needs to be compared with others."""
    return max(min_chars, 2 * max_edits + 2)


def _keys(max_edits: int, min_chars: int) -> Column:
    """Lookup keys of ``text``: two texts within ``max_edits`` edits share at least one.

    Lengths are rounded down to three binary digits, and a text is cut as its own rounded length asks, and as that
    of any text shorter by up to ``max_edits`` does. Then some segment ``i`` is whole, with at most ``i`` edits
    before it and ``max_edits - i`` after it. Counted from the nearer end, it moves by the lesser of the two at
    most. A window that is shorter than the segment by this number, taken at each place within the segment, meets
    its like in the other text whichever way the segment moved.
    """
    segments = max_edits + 1
    places = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(min(i, max_edits - i)).alias("moves"), F.lit(at).alias("at"))
        for i in range(segments)
        for at in range(min(i, max_edits - i) + 1)
    ])

    def rounded(length: Column) -> Column:
        unit = F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(length)) - 3, F.lit(0)))
        return length - length % unit

    def key(length: Column, cut: Column, place: Column) -> Column:
        size = F.call_function("div", cut, F.lit(segments)).cast("int")
        begin = F.when(place["i"] * 2 <= max_edits, place["i"] * size).otherwise(length - (segments - place["i"]) * size)
        window = F.substring("text", begin + place["at"] + 1, size - place["moves"])
        return F.xxhash64(cut, place["i"], window)

    def keys(length: Column) -> Column:
        shorter = [rounded(F.greatest(length - edits, F.lit(_shortest(max_edits, min_chars)))) for edits in range(segments)]
        cuts = F.array_distinct(F.array(*shorter))
        return F.flatten(F.transform(cuts, lambda cut: F.transform(places, lambda place: key(length, cut, place))))

    # As one expression over a constant array, the compiled code stays small enough for the JVM to optimise.
    return _let(F.length("text"), keys)
