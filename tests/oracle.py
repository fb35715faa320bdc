"""Comparison of a Spark job's result with its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("series_fetches", "cube_fetches", "series_catalog", "rate_targets")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if hasattr(v, "as_tuple"):  # Decimal
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (doubles to 6 places)."""
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_duck = [r for r in b if r not in sa][:5]
    return False, (
        f"spark {len(a)} rows, duckdb {len(b)} rows; columns {cols}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
