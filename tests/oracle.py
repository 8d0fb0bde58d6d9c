"""Compare a Spark DataFrame with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["hotels", "hotel_lines", "weather_readings", "geocode_results", "country_codes"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows, columns, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def _key(row, names):
    return tuple((0, "") if row[c] is None else (1, repr(_norm(row[c], 6))) for c in names)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x, 10) == _norm(y, 10)


def _close(got, expected, names) -> bool:
    """Equal up to float rounding: rows paired after sorting on rounded values."""
    if len(got) != len(expected):
        return False
    a = sorted(got, key=lambda r: _key(r, names))
    b = sorted(expected, key=lambda r: _key(r, names))
    return all(_same(x[c], y[c]) for x, y in zip(a, b) for c in names)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def diff(df, con, sql, digits: int = 10) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    expected, names = duck_rows(con, sql)
    got = spark_rows(df)
    missing = [c for c in names if c not in df.columns]
    if missing:
        return f"columns missing from the job: {missing}"
    a, b = normalise(got, names, digits), normalise(expected, names, digits)
    if a == b or _close(got, expected, names):
        return None
    extra, lost = a - b, b - a
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; "
        f"only in job {sum(extra.values())}: {list(extra)[:3]}; "
        f"only in reference {sum(lost.values())}: {list(lost)[:3]}"
    )
