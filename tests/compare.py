"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("entries", "target_docs", "searches", "removals", "submissions", "sync_runs",
          "sync_jobs", "rejects", "changes")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None):
    """Return a short description of the differences, or '' when equal."""
    cols, duck_rows = duck(tables_dir, sql)
    sdf = spark_df.select(*cols) if columns is None else spark_df.select(*columns)
    got = Counter(rows_of(sdf))
    want = Counter(tuple(_norm(x) for x in r) for r in duck_rows)
    if got == want:
        return ""
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"only in spark: {extra}; only in duckdb: {missing}")
