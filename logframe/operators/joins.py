"""Equi-joins on shared column names.

Keys appear once in the output and NULL keys never match. Catalyst and
adaptive execution pick the strategy at run time from measured sizes; the
only explicit broadcast is for tables built from local rows, whose size is
known before the job starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Local lookup tables up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_inner(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join; repeated keys on both sides multiply."""
    return left.join(right, _keys(keys), "inner")


def join_multi_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a composite key."""
    return left.join(right, _keys(keys), "inner")


def distinct_right_keys(right: DataFrame, keys) -> DataFrame:
    """The right side reduced to its distinct keys, deduplicated map-side before the shuffle."""
    return right.select(*_keys(keys)).dropDuplicates()


def join_semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with at least one match, in the left schema, never multiplied."""
    return left.join(distinct_right_keys(right, keys), _keys(keys), "left_semi")


def join_anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with no match; rows with a NULL key have none, so they stay."""
    return left.join(distinct_right_keys(right, keys), _keys(keys), "left_anti")


def join_lookup(df: DataFrame, lookup: DataFrame, keys, lookup_rows: int, how: str = "inner") -> DataFrame:
    """Join to a lookup table made from ``lookup_rows`` local rows.

    The lookup is broadcast only when its row count is within
    :data:`MAX_BROADCAST_ROWS`; otherwise the planner chooses.
    """
    side = F.broadcast(lookup) if lookup_rows <= MAX_BROADCAST_ROWS else lookup
    return df.join(side, _keys(keys), how)
