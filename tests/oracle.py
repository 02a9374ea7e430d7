"""Compare a Spark DataFrame with DuckDB SQL over the same source tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from pluvia.sources.tables import SOURCE_TABLES, source_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_path(root, t)}')")
    return con


def _canon_value(v, digits: int):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{round(v, digits):.{digits}f}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_canon_value(x, digits) for x in v) + "]"
    if hasattr(v, "item"):
        return _canon_value(v.item(), digits)
    return str(v)


def canon_rows(rows, digits: int = 6) -> list[tuple]:
    return sorted(tuple(_canon_value(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches(df, sql: str, root: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (doubles rounded)."""
    con = duck(root)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = canon_rows(spark_rows(df), digits)
    want = canon_rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
