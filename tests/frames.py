"""Helpers to compare Spark results with DuckDB results as multisets of rows, and to read plans."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

INPUT_TABLES = ("ratings", "rating_lines", "movie_lines", "year_fixes")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _cell(v.item(), digits)
    return v


def normalise(rows: list[tuple], digits: int = 3) -> list[tuple]:
    """Rows with NaN as None, sorted by a key that rounds floats coarsely."""

    def key(r):
        return tuple((x is not None, str(type(x)), x if x is not None else 0) for x in (_cell(v, digits) for v in r))

    return sorted([tuple(_cell(v, 12) for v in r) for r in rows], key=key)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal row multisets, floats compared with a tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(normalise(a), normalise(b)):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, rows


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    a, b = normalise(a), normalise(b)
    sa, sb = pd.Series(a, dtype=object).value_counts(), pd.Series(b, dtype=object).value_counts()
    only_a = [(k, v) for k, v in sa.items() if sb.get(k, 0) != v][:limit]
    only_b = [(k, v) for k, v in sb.items() if sa.get(k, 0) != v][:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"


def below_exchange(df, key):
    """The part of a plan that runs before rows move to the task of their ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex(f"Exchange hashpartitioning({key}#") :]
