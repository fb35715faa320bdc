"""Column transforms shared by every job.

Each function takes and returns a ``Column`` built only from Spark built-ins, so it runs inside
whole-stage code generation and can be used inside higher-order functions (``transform``,
``filter``, ``exists``) on payload arrays as well as on plain table columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, at most one dot and at least one digit ("0.5", "-.5", "5.", "+12").
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Day/month/four-digit year with one- or two-digit day and month ("1/3/2024", "01/03/2024").
DAY_MONTH_YEAR_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A six-digit yyyyMM period key of the category cube ("202403").
YEAR_MONTH_KEY = r"^[0-9]{6}\z"
# Leading and trailing white space in the Unicode sense (no-break space included).
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"
# Name of the all-items row of the basket, with the composed letter U+00CD.
ALL_ITEMS_NAME = "Índice geral"
# Length of the leading digit code of a basket category name, by hierarchy level.
LEVEL_BY_CODE_LENGTH = {1: "group", 2: "subgroup", 4: "item", 7: "subitem"}
# Precision used before comparing computed doubles with thresholds or with each other.
COMPARE_DECIMALS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(text: Column | str) -> Column:
    """First day of the month of a ``d/M/yyyy`` date text; null for impossible or foreign dates."""
    t = _col(text)
    return F.when(
        t.rlike(DAY_MONTH_YEAR_TEXT), F.trunc(F.try_to_date(t, "d/M/yyyy"), "month")
    )


def parse_decimal(text: Column | str) -> Column:
    """Number written with a dot or a comma decimal mark; anything else is null."""
    t = F.translate(_col(text), ",", ".")
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def parse_number(text: Column | str) -> Column:
    """Number written with a dot decimal mark only; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def parse_period_key(key: Column | str) -> Column:
    """First day of the month named by a six-digit ``yyyyMM`` key; null otherwise."""
    k = _col(key)
    return F.when(k.rlike(YEAR_MONTH_KEY), F.try_to_date(k, "yyyyMM"))


def strip_white_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), OUTER_WHITE_SPACE, "")


def level_code(name: Column | str) -> Column:
    """The leading digit code of a category name when it has a hierarchy length, else null."""
    code = F.regexp_extract(strip_white_space(name), r"^([0-9]+)[.]", 1)
    return F.when(F.length(code).isin(*LEVEL_BY_CODE_LENGTH), code)


def hierarchy_level(name: Column | str) -> Column:
    """Basket level of a category name: total, group, subgroup, item, subitem or other."""
    stripped = strip_white_space(name)
    code_length = F.length(F.regexp_extract(stripped, r"^([0-9]+)[.]", 1))
    expr = F.when(stripped == F.lit(ALL_ITEMS_NAME), F.lit("total"))
    for length, level in LEVEL_BY_CODE_LENGTH.items():
        expr = expr.when(code_length == length, F.lit(level))
    return expr.otherwise(F.lit("other"))


def rounded(c: Column | str) -> Column:
    return F.round(_col(c), COMPARE_DECIMALS)


def direction(change: Column | str) -> Column:
    """'up', 'down' or 'flat'; zero and null are flat."""
    r = rounded(change)
    return F.when(r > 0, "up").when(r < 0, "down").otherwise("flat")


# Severity presets of the reports: (threshold for 'high', threshold for 'medium'); None when the
# preset has no such label. Every comparison is a strict "greater than".
BAND_PRESETS: dict[str, tuple[float | None, float | None]] = {
    "kpi_monthly": (None, 0.5),
    "kpi_12m": (6.0, None),
    "sign": (0.0, None),
    "annual": (5.0, 3.0),
    "monthly": (0.5, 0.3),
    "class_monthly": (0.5, 0.0),
    "class_12m": (6.0, 3.0),
    "contribution": (0.1, 0.04),
}


def band(value: Column | str, preset: str) -> Column:
    """Severity label of a value under a named preset; a null value falls into 'low'."""
    high, medium = BAND_PRESETS[preset]
    r = rounded(value)
    expr = None
    for threshold, label in ((high, "high"), (medium, "medium")):
        if threshold is None:
            continue
        expr = (F.when if expr is None else expr.when)(r > threshold, F.lit(label))
    return expr.otherwise(F.lit("low"))


def percent_label(value: Column | str, decimals: int = 2, sign: str = "positive") -> Column:
    """Report text of a percent value: '+0.12%', '0.00%', '-0.00%', or an em dash when null.

    ``format_number`` with a pattern rounds the exact binary value half-to-even, as the reports
    print it (0.125 gives 0.12, 2.675 gives 2.67) and keeps the sign of a negative value that
    rounds to zero. ``sign`` chooses when a plus is printed: 'positive' (above zero), 'always'
    (zero and above) or 'none'.
    """
    v = _col(value)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    plus = {"positive": v > 0, "always": v >= 0, "none": F.lit(False)}[sign]
    text = F.concat(
        F.when(plus, F.lit("+")).otherwise(F.lit("")),
        F.call_function("format_number", v, F.lit(pattern)),
        F.lit("%"),
    )
    return F.when(v.isNull(), F.lit("—")).otherwise(text)


def growth(value: Column | str) -> Column:
    """Growth factor of a monthly percent rate."""
    return F.lit(1.0) + _col(value) / F.lit(100.0)


def compounded(product_of_growth: Column) -> Column:
    """Percent rate of a product of growth factors."""
    return (product_of_growth - F.lit(1.0)) * F.lit(100.0)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def months_between_periods(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one first-of-month date to another."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
