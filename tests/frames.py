"""Helpers to compare result sets from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("feed_records", "offset_commits", "topic_partitions")

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - _EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def duckdb_rows(folder: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing={missing} extra={extra}"
