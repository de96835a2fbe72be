"""Compare a Spark job's result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["positions", "ledger", "equity_quotes", "bars", "option_chain", "position_edits",
          "sheet_state", "price_exports", "market_holidays"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):  # a SQL struct, in field order like a Spark Row
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols, expected = duckdb_rows(sql, folder)
    problems = []
    if list(cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        problems.append(f"row count spark={len(got)} sql={len(want)}")
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:5]
    only_w = [r for r in want if r not in gs][:5]
    if only_g or only_w:
        problems.append(f"only in spark: {only_g}\nonly in sql: {only_w}")
    return problems
