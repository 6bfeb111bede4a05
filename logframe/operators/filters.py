"""Row filters. All are plain predicates, so Catalyst pushes what it can into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions._cols import as_col
from logframe.functions.text import integer_text_roundtrips


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where the SQL predicate is true (NULL counts as false)."""
    return df.where(predicate)


def filter_like(df: DataFrame, col, pattern: str) -> DataFrame:
    """Case-sensitive ``LIKE``: ``%`` any run, ``_`` exactly one character."""
    return df.where(as_col(col).like(pattern))


def filter_isin(df: DataFrame, col, values: Sequence) -> DataFrame:
    """Keep rows whose value equals one of ``values`` exactly; NULL never matches.

    For very long lists, join against a table of the values instead.
    """
    return df.where(as_col(col).isin(list(values)))


def filter_null(df: DataFrame, col, keep_null: bool = False) -> DataFrame:
    """Keep the non-NULL rows (NaN is a value), or only the NULL ones."""
    c = as_col(col)
    return df.where(c.isNull() if keep_null else c.isNotNull())


def filter_contains(df: DataFrame, col, needle: str) -> DataFrame:
    """Literal substring match, no wildcards; NULL drops."""
    return df.where(as_col(col).contains(needle))


def filter_contains_any(df: DataFrame, col, needles: Sequence[str]) -> DataFrame:
    """Keep rows whose value contains any needle literally; an empty list keeps nothing."""
    needles = list(needles)
    if not needles:
        return df.where(F.lit(False))
    c = as_col(col)
    cond = None
    for n in needles:
        term = c.contains(n)
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def filter_columns_differ(df: DataFrame, a, b) -> DataFrame:
    """Keep rows where both values are present and unequal."""
    return df.where(as_col(a) != as_col(b))


def filter_integer_strings(df: DataFrame, col) -> DataFrame:
    """Keep rows whose text is an integer that survives text -> bigint -> text unchanged in length."""
    return df.where(integer_text_roundtrips(col))


def matching_values(df: DataFrame, col, needle: str, name: str | None = None) -> DataFrame:
    """Only the values of ``col`` that contain ``needle``, one row per input row."""
    c = as_col(col)
    return df.where(c.contains(needle)).select(c.alias(name) if name else c)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN in float columns) in any column of ``subset`` (all by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)
