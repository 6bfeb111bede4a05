"""Calendar spines and day-partition reruns.

A spine is the full list of days (or day-hour labels) of an inclusive range,
so that periods without data appear with zero counts. Both ends are
``yyyyMMdd`` and inclusive; a reversed range is empty (Spark's ``sequence``
would count down, so it is guarded). Aggregates are computed first and the
spine, whose size depends only on the range, is joined to the small result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.sources.files import replace_days

DAY_FORMAT = "%Y%m%d"


def parse_day(day: str) -> _dt.date:
    return _dt.datetime.strptime(day, DAY_FORMAT).date()


def day_spine(spark: SparkSession, start: str, end: str, name: str = "day") -> DataFrame:
    """One ``date`` row per calendar day from ``start`` to ``end`` inclusive; empty if reversed."""
    bounds = spark.range(1).select(
        F.to_date(F.lit(start), "yyyyMMdd").alias("_lf_s"), F.to_date(F.lit(end), "yyyyMMdd").alias("_lf_e")
    )
    days = F.when(
        F.col("_lf_s") <= F.col("_lf_e"), F.sequence(F.col("_lf_s"), F.col("_lf_e"), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.explode(days).alias(name))


def hour_labels() -> Column:
    """Array of the 24 labels ``'01'`` .. ``'24'``."""
    return F.transform(F.sequence(F.lit(1), F.lit(24)), lambda h: F.lpad(h.cast("string"), 2, "0"))


def daily_spine(
    df: DataFrame, day: Column, start: str, end: str, aggs: Sequence[Column], name: str = "day"
) -> DataFrame:
    """Aggregate ``df`` per day of ``day`` over the range, keeping empty days.

    ``aggs`` must be named counts; days without rows get 0 for each.
    """
    spark = df.sparkSession
    lo, hi = parse_day(start), parse_day(end)
    keyed = df.withColumn(name, day).where(F.col(name).between(F.lit(lo), F.lit(hi)))
    per_day = keyed.groupBy(name).agg(*aggs)
    metrics = [c for c in per_day.columns if c != name]
    spine = day_spine(spark, start, end, name)
    return spine.join(per_day, name, "left").select(
        name, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def hourly_spine(
    df: DataFrame, day: Column, hour: Column, start: str, end: str, aggs: Sequence[Column],
    day_name: str = "day", hour_name: str = "hour",
) -> DataFrame:
    """Aggregate per day and hour label over the range, keeping every empty hour."""
    spark = df.sparkSession
    lo, hi = parse_day(start), parse_day(end)
    keyed = df.withColumn(day_name, day).withColumn(hour_name, hour).where(F.col(day_name).between(F.lit(lo), F.lit(hi)))
    per_hour = keyed.groupBy(day_name, hour_name).agg(*aggs)
    metrics = [c for c in per_hour.columns if c not in (day_name, hour_name)]
    spine = day_spine(spark, start, end, day_name).select(day_name, F.explode(hour_labels()).alias(hour_name))
    return spine.join(per_hour, [day_name, hour_name], "left").select(
        day_name, hour_name, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def days_between(start: str, end: str) -> list[str]:
    """The ``yyyyMMdd`` days from ``start`` to ``end`` inclusive; empty if reversed."""
    first, last = parse_day(start), parse_day(end)
    return [(first + _dt.timedelta(days=i)).strftime(DAY_FORMAT) for i in range((last - first).days + 1)]


def target_days(as_of: str, lag_days: int = 3, days: int = 1) -> list[str]:
    """The ``days`` calendar days ending at ``as_of - lag_days`` (no wall clock involved)."""
    last = parse_day(as_of) - _dt.timedelta(days=lag_days)
    return [(last - _dt.timedelta(days=i)).strftime(DAY_FORMAT) for i in range(days - 1, -1, -1)]


def backfill_days(
    df: DataFrame,
    day_col: str,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    as_of: str,
    lag_days: int = 3,
    days: int = 1,
    out_day: str = "day",
) -> list[str]:
    """Recompute the target days and replace just their partitions under ``path``.

    ``transform`` receives the rows of the target days and must keep a column
    ``out_day``. Each target day's folder is replaced, also by an empty one
    when the day now yields no rows; other day folders are left as they are,
    and a rerun writes the same rows again. Returns the target days.
    """
    chosen = target_days(as_of, lag_days, days)
    replace_days(transform(df.where(F.col(day_col).isin(chosen))), path, chosen, out_day)
    return chosen
