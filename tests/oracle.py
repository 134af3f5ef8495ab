"""Run reference SQL in DuckDB over a folder of tables and compare result rows."""

from __future__ import annotations

import math
import os

import duckdb

from tributary.sources.tables import OTHER_TABLES, TABLES


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*TABLES, *OTHER_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duckdb_rows(folder, sql))
    assert len(got) == len(want)
    assert got == want
