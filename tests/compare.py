"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = (
    "listing_pages", "id_registry", "id_fallback", "price_bars",
    "backfill_responses", "facts_requests", "xbrl_facts", "metric_tags",
)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, spark_cols, sql_cols, sql_rows):
    assert list(spark_cols) == list(sql_cols), (spark_cols, sql_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
