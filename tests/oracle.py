"""Comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("invoice_lines", "landed_lines", "action_playbook")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _sorted(rows, places: int):
    """Rows sorted on rounded values; the unrounded values are kept to compare."""
    keyed = [(_key(tuple(_norm(v, places) for v in r)), tuple(_norm(v, 15) for v in r)) for r in rows]
    return [row for _, row in sorted(keyed, key=lambda kv: kv[0])]


def rows_of_spark(df, places: int = 6):
    return _sorted(df.collect(), places)


def rows_of_sql(con, sql: str, places: int = 6):
    return _sorted(con.execute(sql).fetchall(), places)


def assert_same(df, con, sql: str, places: int = 6, rel: float = 1e-9):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    cols = df.columns
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -places), (c, g, w)
            else:
                assert a == b, (c, g, w)
