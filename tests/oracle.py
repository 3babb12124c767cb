"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["products", "bom_edges", "stock_snapshots", "planner_loads", "members", "pos_lines",
          "web_orders", "web_order_lines", "void_records", "stock_moves", "transfer_lines",
          "survey_answers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], places) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, columns, places: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], places) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str, places: int = 6):
    cols, got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, cols, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
