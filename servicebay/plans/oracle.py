"""Comparison of a Spark result with reference SQL run by DuckDB.

Used by tests: the landed tables of a data folder are registered as DuckDB views
under their own names, the SQL runs there, and both results are compared as
multisets with a small relative tolerance on floating-point values.
"""

from __future__ import annotations

import datetime as _dt
import math
import posixpath

TABLES = ("visit_records", "export_files", "workshops")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = posixpath.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    import decimal

    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    return ("s", str(v))


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "n" and b[0] == "n":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple(("n", round(x[1], 6)) if x[0] == "n" else x for x in row)


def compare_rows(spark_rows, ref_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=lambda r: repr(_key(r)))
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
