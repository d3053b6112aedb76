"""Run reference SQL in DuckDB over a folder of Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import math
import os
import pkgutil

import duckdb

from lapsekit import catalog, plans


def reference_sql() -> dict[str, str]:
    """The SQL of every job that has some: job ``x`` is stated by the constant ``X_SQL`` of its module."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__):
        constants = vars(importlib.import_module(f"lapsekit.plans.{module.name}"))
        found |= {name[:-4].lower(): sql for name, sql in constants.items() if name.endswith("_SQL")}
    return {name: sql for name, sql in found.items() if hasattr(catalog, name)}


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    """All rows of a Spark DataFrame as normalised tuples, sorted."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised, sorted rows of a DuckDB query."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    return cols, rows


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """``None`` when both sides hold the same rows and columns, else a short report."""
    cols, expected = sql_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    extra = sorted(gs - es, key=_key)[:limit]
    missing = sorted(es - gs, key=_key)[:limit]
    return f"rows differ: spark={len(got)} sql={len(expected)}\n only spark: {extra}\n only sql: {missing}"
