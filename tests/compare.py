"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("job_postings", "posting_feed", "skill_vocabulary")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int = 12):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted on a coarse form so float noise cannot reorder them."""
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows),
        key=lambda t: repr(tuple(("num", float(f"{x[1]:.6g}")) if x[0] == "num" else x for x in t)),
    )


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "num" and y[0] == "num":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalized(got), normalized(expected)
    for x, y in zip(a, b):
        assert _close(x, y), f"first differing row:\n spark  {x}\n duckdb {y}"
