"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "gridlens" / "plans" / "sql"
TABLES = ["market_hours", "series_catalog", "market_objects", "node_prices", "zone_loads", "series_forecasts",
          "gen_readings", "weather"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def reference_rows(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, round(f, 4))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _row_key(row) -> tuple:
    return tuple(_norm(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float, Decimal)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def mismatches(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6,
               limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    out = []
    for g, w in zip(sorted(got, key=_row_key), sorted(want, key=_row_key)):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)):
            out.append(f"{g} != {w}")
            if len(out) >= limit:
                break
    return out
