"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from mailsift.sources.tables import SCHEMAS, table_path


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6):
    cols, want = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    g, w = multiset(got, digits), multiset(want, digits)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
