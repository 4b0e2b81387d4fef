"""Rows of Spark and DuckDB results as comparable plain values."""

import datetime as dt
import decimal
import os

import duckdb


def duckdb_views(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def rows(df):
    """Rows of a Spark DataFrame as sorted tuples with comparable plain values."""
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def _plain(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v
