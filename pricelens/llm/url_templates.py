"""URL filtering with a tree of path templates per host.

A short list of rules decides the URLs that it covers. These then serve as examples for the rest: the paths
of each host form a tree, in which segments that vary too much to be names become wildcards, and sibling
branches whose share of blocked examples does not differ by more than chance are merged. A URL that no rule
covers is blocked if the examples on its branch are nearly all blocked. The tree is built level by level
with aggregates, so a host with a third of all pages is counted by many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.stored import stored

DEPTH = 4
MAX_NAMES = 24
SMOOTHING = 4.0
BLOCK_PURITY = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null or a text without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict, else null."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit(f".{r.host}")))
            & F.startswith(F.col("path"), F.lit(r.path)),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judged_urls(pages: DataFrame, rules: list[UrlRule], depth: int = DEPTH) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored, and repeated rows are all judged.
    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, else ``block`` if the smoothed
    share of blocked URLs among the rule-covered ones of the same branch reaches ``BLOCK_PURITY``. A branch
    without such examples is allowed, and so is a URL without a host.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = stored(urls.withColumn("segments", segments))
    branches = _grouped(urls, depth)
    placed = urls.join(branches.withColumnRenamed("host", "of"), (F.col("host") == F.col("of")) & (
        _shape(depth) == F.col("shape")), "left")
    learnt = F.when(F.col("purity") >= BLOCK_PURITY, "block").otherwise("allow")
    return placed.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", learnt).alias("verdict"), "template", "purity",
    )


def _shape(depth: int) -> Column:
    """The first segments of a path, with any segment that holds a digit as a wildcard."""
    first = F.slice("segments", 1, depth)
    return F.array_join(F.transform(first, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/")


def _grouped(urls: DataFrame, depth: int) -> DataFrame:
    """``host``, ``shape``, ``template`` and ``purity`` for every path shape of every host."""
    blocked = F.col("fit.verdict") == "block"
    shapes = stored(
        urls.groupBy("host", _shape(depth).alias("shape")).agg(
            F.count("*").alias("urls"), F.count("fit.verdict").alias("examples"), F.count_if(blocked).alias("blocked")
        )
    )
    nodes = shapes.withColumn("names", F.split("shape", "/")).withColumn("template", F.lit(""))
    for level in range(depth):
        name = F.get("names", F.lit(level))
        siblings = nodes.groupBy("host", "template").agg(F.count_distinct(name).alias("distinct_names"))
        joined = nodes.join(siblings, ["host", "template"])
        step = F.when(F.col("distinct_names") > MAX_NAMES, "*").otherwise(name)
        nodes = joined.withColumn(
            "template", F.when(name.isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", step))
        ).drop("distinct_names")
    branches = nodes.groupBy("host", "template").agg(F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked"))
    return nodes.select("host", "shape", "template").join(_merged(branches), ["host", "template"])


def _merged(branches: DataFrame) -> DataFrame:
    """``purity`` of each branch, counted over the siblings that are statistically alike.

    Siblings are put in order of their share of blocked examples; where two neighbours differ by more than
    twice the standard error, a new group begins. Branches without examples form no group.
    """
    parent = F.regexp_replace("template", "/[^/]*$", "")
    share = (F.col("blocked") + 1) / (F.col("examples") + 2)
    variance = share * (1 - share) / (F.col("examples") + 3)
    known = branches.where("examples > 0").withColumns({"parent": parent, "share": share, "variance": variance})
    order = Window.partitionBy("host", "parent").orderBy("share", "template")
    apart = F.col("share") - F.lag("share").over(order) > 2 * F.sqrt(F.col("variance") + F.lag("variance").over(order))
    grouped = known.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "group", F.sum("apart").over(order)
    )
    alike = Window.partitionBy("host", "parent", "group")
    purity = F.sum("blocked").over(alike) / (F.sum("examples").over(alike) + SMOOTHING)
    return branches.select("host", "template").join(
        grouped.select("host", "template", purity.alias("purity")), ["host", "template"], "left"
    )
