"""Generators: one row per array element or map entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions._cols import as_col


def explode_array(df: DataFrame, col, name: str, keep=None) -> DataFrame:
    """One row per element; NULL elements stay, NULL or empty arrays give no row."""
    keep = list(keep) if keep is not None else [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(as_col(col)).alias(name))


def explode_map(df: DataFrame, col, keep=()) -> DataFrame:
    """One ``key``, ``value`` row per entry; NULL or empty maps give no row."""
    return df.select(*keep, F.explode(as_col(col)).alias("key", "value"))
