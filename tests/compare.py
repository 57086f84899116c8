"""Comparing a Spark result with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("order_feed", "broker_feed", "grid_rows", "campaign_items", "accounts", "users", "suppliers",
              "supplier_classes", "handovers", "products", "product_edits", "links", "reviews")


def duck(root: str, sql: str):
    """Run ``sql`` with every raw table of ``root`` registered as a view; returns (columns, rows)."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def assert_same(spark_df, cols, rows, columns=None):
    """Multiset equality of a Spark result and (cols, rows) on ``columns`` (default: the SQL columns)."""
    columns = columns or cols
    idx = [cols.index(c) for c in columns]
    expected = sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=_key)
    actual = rows_of(spark_df, columns)
    from collections import Counter
    ca, ce = Counter(actual), Counter(expected)
    only_spark = list((ca - ce).elements())[:3]
    only_expected = list((ce - ca).elements())[:3]
    assert not only_spark and not only_expected, (
        f"spark {len(actual)} rows, expected {len(expected)}\n only in spark: {only_spark}\n"
        f" only expected: {only_expected}")
