"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    """Comparable form of a value from either engine."""
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return repr(row)


def rows_of_spark(df: DataFrame, digits: int = 6):
    return sorted((norm(r, digits) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, digits: int = 6):
    return sorted((norm(r, digits) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df: DataFrame, con, sql: str, digits: int = 6, columns=None):
    got = rows_of_spark(df, digits)
    exp = rows_of_sql(con, sql, digits)
    if columns is not None:
        assert df.columns == list(columns)
    if got != exp:
        gs, es = set(got), set(exp)
        extra = [r for r in got if r not in es][:5]
        missing = [r for r in exp if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(exp)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
