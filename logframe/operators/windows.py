"""Ranking, numbering and per-group counts.

A window partitioned by a hot key sends that whole key to one task. Where the
result per row only needs a group-level number (a group size, a rank by a
column that repeats), the number is computed by a partial aggregate, which
reduces hot keys map-side, and joined back; adaptive execution then chooses a
broadcast or splits a skewed join partition. Top-N filters compare a rank with
a literal so Spark inserts a ``WindowGroupLimit`` below the shuffle and each
task forwards at most N rows (plus ties) per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _join_back(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key numbers back onto every row; NULL keys match NULL keys."""
    left, right = df.alias("_lf_l"), small.alias("_lf_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_lf_l.{k}").eqNullSafe(F.col(f"_lf_r.{k}")) for k in keys])
    extra = [c for c in small.columns if c not in keys]
    return left.join(right, cond, "inner").select("_lf_l.*", *[F.col(f"_lf_r.{c}") for c in extra])


def number_rows(df: DataFrame, keys, order_by: Sequence, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n per group in ``order_by`` order, no gaps, no shared numbers.

    Built on a range partitioning of the key and order, so even a group with
    a large share of all rows is numbered by many tasks (see
    :func:`logframe.operators.ordering.running_row_number`). A frame that
    already has ``name`` is returned unchanged, so numbering twice is harmless.
    """
    if name in df.columns:
        return df
    from logframe.operators.ordering import running_row_number

    return running_row_number(df, _keys(keys), list(order_by), name, partitions)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the one with the greatest ``struct(*order)``.

    ``max_by`` is a partial aggregate, so a key with millions of rows is
    reduced inside each task and only one candidate per key and task is
    shuffled. Rows tied on the whole order are interchangeable.
    """
    keys = _keys(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_lf_row"))
    return picked.select(*keys, *[F.col("_lf_row").getField(c).alias(c) for c in others])


def boolean_preference(col) -> Column:
    """Order value preferring true, then false, then NULL (largest first)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit(2)).when(~c, F.lit(1)).otherwise(F.lit(0))


def group_ranks(df: DataFrame, keys, order_col: str, name: str = "rank") -> DataFrame:
    """Per (group, value of ``order_col``): ``1 + rows of the group with a smaller value``.

    Built from counts per (group, value), so rows sharing a value share a rank
    and gaps follow, exactly like ``rank()`` ordered ascending with NULLs first.
    """
    keys = _keys(keys)
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_lf_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
    running = F.sum("_lf_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(*keys, order_col, (running - F.col("_lf_n") + 1).alias(name))


def rank_label(df: DataFrame, keys, order_col: str, label_col: str, name: str, rank_name: str = "_lf_rank") -> DataFrame:
    """Add ``label(rank)`` where rank orders ``order_col`` ascending within each group.

    A NULL label gives just ``(rank)``.
    """
    keys = _keys(keys)
    ranks = group_ranks(df, keys, order_col, rank_name)
    joined = _join_back(df, ranks, keys + [order_col])
    label = F.concat_ws("", F.col(label_col), F.lit("("), F.col(rank_name).cast("string"), F.lit(")"))
    return joined.withColumn(name, label).drop(rank_name)


def partition_count(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Put the number of rows of each group on every row of it."""
    keys = _keys(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return _join_back(df, sizes, keys)


def top_n_per_group(df: DataFrame, keys, order_by: Sequence, n: int = 100, name: str = "rank") -> DataFrame:
    """Rows with ``rank() <= n`` per group; ties share a rank, so more than ``n`` rows can return."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)


def top_n_complete_rows(
    df: DataFrame, keys, order_by: Sequence, n: int = 100, name: str = "rank", subset=None
) -> DataFrame:
    """Drop rows with a missing value first (all columns by default), then keep the top ``n``."""
    complete = df.dropna(how="any", subset=list(subset) if subset else None)
    return top_n_per_group(complete, keys, order_by, n, name)
