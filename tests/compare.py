"""Multiset comparison of a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "film_credits_csv", "series_credits_csv", "movie_detail_responses",
    "person_credit_responses", "top_rated_responses",
]


def duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(input_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    """Collect with timestamps as UTC instants, whatever the local zone."""
    return [tuple(r) for r in df.collect()]


def _sort_key(row):
    """Order rows by their non-float values first, so float noise never reorders them."""
    exact = tuple((0, "") if v is None or isinstance(v, float) else (1, repr(v)) for v in row)
    floats = tuple(v if isinstance(v, float) else 0.0 for v in row)
    return exact, floats


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_show: int = 5) -> str | None:
    """None when the two results are equal as multisets with equal column names, else a description.

    Floats are compared with a relative tolerance of 1e-9, since sums depend on order.
    """
    rel = con.sql(sql)
    cols = list(rel.columns)
    if cols != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in spark_rows(spark_df)), key=_sort_key)
    if len(expected) == len(actual) and all(_close(a, b) for a, b in zip(expected, actual)):
        return None
    e, a = normalise(expected), normalise(actual)
    missing = list((e - a).elements())[:max_show]
    extra = list((a - e).elements())[:max_show]
    return (f"rows differ: spark {len(actual)} duckdb {len(expected)}; "
            f"only in duckdb {missing}; only in spark {extra}")
