"""Grouped and whole-table aggregates.

Every aggregate here is split by Spark into a map-side partial step and a
final step, so a hot key is reduced inside each task before the shuffle and
only one partial row per key and task crosses the network. Group reducers that
are often written as UDFs over ``collect_list`` are expressed with
``count_if`` or ``max_by`` so that no list is built at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions._cols import as_col

# Score thresholds of the conversion-score distribution report.
DEFAULT_THRESHOLDS = (0.005, 0.01, 0.05, 0.1)


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def group_mean(df: DataFrame, keys, col, name: str = "mean") -> DataFrame:
    """Mean of the non-NULL values per group; NULL when all are NULL."""
    return df.groupBy(*_keys(keys)).agg(F.avg(as_col(col)).alias(name))


def group_mean_count(df: DataFrame, keys, col, mean_name: str = "avg", count_name: str = "count") -> DataFrame:
    """Mean of non-NULL values and the count of all rows, in one pass."""
    return df.groupBy(*_keys(keys)).agg(F.avg(as_col(col)).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def global_sum(df: DataFrame, col, name: str = "sum") -> DataFrame:
    """One row: the whole-table sum; NULL for an empty table."""
    return df.agg(F.sum(as_col(col)).alias(name))


def ratio_name(threshold: float, prefix: str = "ratio_lt_") -> str:
    """Column name for a threshold: ``0.005`` gives ``ratio_lt_0_005``."""
    return prefix + repr(float(threshold)).replace(".", "_")


def below_counts(col, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> list[Column]:
    """Per threshold, the number of rows strictly below it (NULL and NaN never are)."""
    c = as_col(col)
    return [F.count_if(c < F.lit(t)).alias(ratio_name(t, "below_")) for t in thresholds]


def ratios_from_counts(
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS, total: str = "total_cnt", scale: int = 4
) -> list[Column]:
    """Turn ``below_<t>`` counts into rounded shares; NULL, not 0, when no row is below."""
    out = []
    for t in thresholds:
        below = F.col(ratio_name(t, "below_"))
        share = F.round(below / F.col(total), scale)
        out.append(F.when(below > 0, share).alias(ratio_name(t)))
    return out


def threshold_ratios(
    df: DataFrame,
    keys,
    col,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    scale: int = 4,
    count_name: str = "total_cnt",
) -> DataFrame:
    """Per group, the share of rows with ``col`` strictly below each threshold, plus the row count.

    The denominator counts every row, NULL and NaN scores included. A group
    with no row below a threshold gets NULL for it. All thresholds share one
    aggregation, hence one shuffle of at most one partial row per group and task.
    """
    keys = _keys(keys)
    counted = df.groupBy(*keys).agg(*below_counts(col, thresholds), F.count(F.lit(1)).alias(count_name))
    return counted.select(*keys, *ratios_from_counts(thresholds, count_name, scale), count_name)


def group_collect_list(df: DataFrame, keys, col, name: str = "values") -> DataFrame:
    """Every non-NULL value per group, repeats kept, sorted ascending.

    The list of one group is held by one task; use :func:`distinct_keys` when
    only the distinct values are needed.
    """
    return df.groupBy(*_keys(keys)).agg(F.array_sort(F.collect_list(as_col(col))).alias(name))


def distinct_values(df: DataFrame, col, name: str | None = None) -> DataFrame:
    """One row per distinct non-NULL value (arrays compare as whole arrays)."""
    c = as_col(col)
    out = df.select(c.alias(name) if name else c)
    return out.where(F.col(out.columns[0]).isNotNull()).distinct()


def distinct_keys(df: DataFrame, keys) -> DataFrame:
    """Distinct key tuples."""
    return df.select(*_keys(keys)).distinct()


def group_count_value(df: DataFrame, keys, col, value, name: str = "count") -> DataFrame:
    """Rows per group whose ``col`` equals ``value`` exactly; 0 when none."""
    return df.groupBy(*_keys(keys)).agg(F.count_if(as_col(col) == F.lit(value)).alias(name))


def group_concat_pairs(
    df: DataFrame, keys, a: str, b: str, order_by: Sequence[str], name: str = "mix"
) -> DataFrame:
    """Per group, ``a`` then ``b`` of each row concatenated, rows in ``order_by`` order.

    Rows with a NULL on either side are skipped, so pairs never misalign; an
    empty group gives ``''``. One struct per row is collected, so ``a`` and
    ``b`` always come from the same row.
    """
    order_by = list(order_by)
    fields = list(dict.fromkeys(order_by + [a, b]))
    pair = F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(*[F.col(f) for f in fields]))
    collected = F.array_sort(F.collect_list(pair))
    text = F.array_join(
        F.transform(collected, lambda s: F.concat(s.getField(a).cast("string"), s.getField(b).cast("string"))), ""
    )
    return df.groupBy(*_keys(keys)).agg(text.alias(name))


def pivot_first(
    df: DataFrame, keys, pivot_col: str, value_col: str, order_by: str, values: Sequence
) -> DataFrame:
    """Long to wide: one column per listed value holding the value of the first row by ``order_by``.

    The values are given, so no job runs to discover them. Rows of other
    categories are ignored, but their keys still get a row (of NULLs).
    ``min_by`` is a partial aggregate, so hot keys are reduced map-side.
    """
    firsts = [F.min_by(value_col, F.when(F.col(pivot_col) == v, F.col(order_by))).alias(str(v)) for v in values]
    return df.groupBy(*_keys(keys)).agg(*firsts)


def approx_quantiles(
    df: DataFrame, keys, col, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000, names=None
) -> DataFrame:
    """Approximate percentiles of the non-NULL, non-NaN values per group.

    Each result is one of the group's values with a rank error of at most
    ``1 / accuracy`` of the group size. The sketch merges map-side.
    """
    c = as_col(col)
    clean = F.when(~F.isnan(c), c)
    names = list(names) if names else [f"p{int(round(p * 100))}" for p in probs]
    q = F.percentile_approx(clean, list(probs), accuracy)
    return df.groupBy(*_keys(keys)).agg(q.alias("_q")).select(
        *_keys(keys), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct(df: DataFrame, keys, col, name: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group, as a double."""
    return df.groupBy(*_keys(keys)).agg(F.approx_count_distinct(as_col(col), rsd).cast("double").alias(name))
