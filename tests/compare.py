"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "conversion_scores", "ad_log_lines", "rec_log", "user_profiles", "placement_stats",
    "instances", "positive_labels", "content_exposure", "slot_catalog",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    """A hashable, order-stable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v) and not getattr(v, "_is_map", False):
            return tuple(norm(x) for x in v.values())
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, map_cols=()):
    out = []
    names = df.columns
    for r in df.collect():
        row = []
        for name, v in zip(names, r):
            if name in map_cols and isinstance(v, dict):
                row.append(tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
            else:
                row.append(norm(v))
        out.append(tuple(row))
    return out


def duck_rows(con, sql, map_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        row = []
        for name, v in zip(names, r):
            if name in map_cols and isinstance(v, dict):
                row.append(tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
            else:
                row.append(norm(v))
        out.append(tuple(row))
    return out


def close(x, y, rel=1e-7) -> bool:
    """Equal values, floats within a relative tolerance (sums in another order differ in the last bits)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, rel) for a, b in zip(x, y))
    return x == y


def diff(df, con, sql, map_cols=()):
    """Rows only in Spark, rows only in DuckDB (empty when equal as multisets).

    Rows are first compared exactly (floats to 9 significant digits); rows
    left over on both sides are then paired up when equal within a tolerance.
    """
    a = Counter(spark_rows(df, map_cols))
    b = Counter(duck_rows(con, sql, map_cols))
    only_a, only_b = a - b, b - a
    if only_a and only_b:
        rest_b = list(only_b.elements())
        unmatched = []
        for row in only_a.elements():
            hit = next((i for i, other in enumerate(rest_b) if close(row, other)), None)
            if hit is None:
                unmatched.append(row)
            else:
                rest_b.pop(hit)
        only_a, only_b = Counter(unmatched), Counter(rest_b)
    return only_a, only_b
