"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 4):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, places: int = 4):
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    cur = con.execute(sql)
    want = normalize(cur.fetchall(), places)
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in DuckDB: {sorted(ws - gs, key=str)[:5]}")
