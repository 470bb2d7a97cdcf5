"""Order-insensitive comparison of a Spark result with rows from DuckDB.

Rows are sorted on their exact parts (text, integers, decimals, times) with floats
rounded coarsely, then compared pairwise, floats with a small relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tessera" / "plans" / "sql"


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, round(value, 2))
    if isinstance(value, bool):
        return (2, value)
    if isinstance(value, (int, Decimal)):
        return (1, float(value))
    if isinstance(value, dt.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    return (5, str(value))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)) and not isinstance(a, bool):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(spark_rows, oracle_rows, limit: int = 3) -> str:
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(r) for r in oracle_rows), key=lambda r: tuple(_key(v) for v in r))
    if len(a) != len(b):
        return f"spark {len(a)} rows, oracle {len(b)} rows; first spark {a[:limit]}; first oracle {b[:limit]}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(u, v) for u, v in zip(x, y))]
    return f"{len(bad)} rows differ: {bad[:limit]}" if bad else ""
