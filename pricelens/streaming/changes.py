"""Tables that are kept as change files and merged on reading.

Each batch adds a folder with its own rows, so what is written follows the size of the batch, not that of the
table. Readers merge all folders by a rule that doesn't depend on their order or on repeats, such as "the newest
row of each key": a batch that is written again changes nothing. From time to time a run of ``FAN_IN`` folders
is merged into one, and runs of those again, so a reader opens few folders and a row is rewritten only as often
as the number of batches has digits. Merged folders are left where they are; :meth:`ChangeTable.superseded`
names those that no reader needs any more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.folders import folder_names

#: The column that numbers the changes, for tables whose rows have no order of their own.
CHANGE = "change"
FAN_IN = 16


@dataclass(frozen=True)
class ChangeTable:
    """``merge`` takes any number of changes, and gives rows that can be merged again."""

    location: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as they are now; none before the first change."""
        return self.merge(self._rows(spark, _cover(self._spans(spark))))

    def append(self, rows: DataFrame) -> None:
        """Add a change, and merge the last full runs of folders that are not merged yet."""
        spark = rows.sparkSession
        taken = [_span(name) for name in folder_names(spark, self.location)]
        number = max((last for _, last in taken), default=-1) + 1
        self._write(rows.withColumn(CHANGE, F.lit(number).cast("long")), (number, number))
        length = FAN_IN
        while length <= number + 1:
            last = (number + 1) // length * length - 1
            run, spans = (last - length + 1, last), self._spans(spark)
            if run not in taken and not any(s[0] <= run[0] and run[1] <= s[1] for s in spans):
                inside = [s for s in spans if run[0] <= s[0] and s[1] <= run[1]]
                self._write(self.merge(self._rows(spark, _cover(inside))), run)
            length *= FAN_IN

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders whose rows were merged into others, or whose writing didn't end."""
        needed = {_name(span) for span in _cover(self._spans(spark))}
        return [f"{self.location}/{name}" for name in sorted(folder_names(spark, self.location)) if name not in needed]

    def _spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        return [_span(name) for name, whole in folder_names(spark, self.location).items() if whole]

    def _rows(self, spark: SparkSession, spans: list[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schema}, {CHANGE} long"
        if not spans:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.location}/{_name(span)}" for span in spans])

    def _write(self, rows: DataFrame, span: tuple[int, int]) -> None:
        rows.write.parquet(f"{self.location}/{_name(span)}")


def newest_of(*keys: str, order: tuple[str, ...] = ("fetched_at", "fetch_id")) -> Callable[[DataFrame], DataFrame]:
    """The rule that keeps the newest row of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*rows.columns), F.struct(*order))
        return rows.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(newest.alias("newest")).select("newest.*")

    return merge


def _name(span: tuple[int, int]) -> str:
    return f"changes-{span[0]:010d}-{span[1]:010d}"


def _span(name: str) -> tuple[int, int]:
    _, first, last = name.split("-")
    return int(first), int(last)


def _cover(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest of the spans; all others lie inside one of them."""
    cover: list[tuple[int, int]] = []
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not cover or span[0] > cover[-1][1]:
            cover.append(span)
    return cover
