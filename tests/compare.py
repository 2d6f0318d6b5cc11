"""Multiset comparison of Spark results with DuckDB results, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

VIEWS = ("site_events", "catalog_items", "site_users", "event_feed")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for v in VIEWS:
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{source_dir}/{v}.parquet')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def _fkey(row):
    return tuple(v for v in row if isinstance(v, float))


def diff(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6) -> str | None:
    """None when equal as multisets (floats within ``rel``), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: (_key(r), _fkey(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: (_key(r), _fkey(r)))
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
