"""Helpers to compare a Spark result with the same query run by DuckDB over the Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = [
    "order_landing",
    "order_files",
    "customer_snapshot",
    "product_catalog",
    "registered_fields",
    "registered_partitions",
    "order_resends",
]


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict(recursive=False).values())
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str) -> str | None:
    """None when both engines give the same columns and the same multiset of rows, else a description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = multiset(s_rows), multiset(d_rows)
    if a == b:
        return None
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark only {extra}; duckdb only {missing}"
