"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "members_raw",
    "accounts_raw",
    "txns_raw",
    "logins_raw",
    "txn_feed_text",
    "feature_versions",
    "member_outcomes",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
