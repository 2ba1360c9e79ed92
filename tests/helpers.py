"""Result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from hrforge.sources.schemas import RAW_TABLES


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    return value


def _k(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_k(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, _k(v) if v is not None else 0) for v in row)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, folder: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        out.append(tuple(normalise(_plain(v)) for v in r))
    return cols, sorted(out, key=_key)


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    only_a = [r for r in a if not any(close(r, x) for x in b)][:limit]
    only_b = [r for r in b if not any(close(r, x) for x in a)][:limit]
    return f"rows {len(a)} vs {len(b)}\nonly in spark: {only_a}\nonly in sql: {only_b}"
