"""Readers, writers, calendar spines and day-partition reruns."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logframe.operators.calendar import backfill_days, daily_spine, day_spine, hourly_spine, target_days
from logframe.plans import conversion
from logframe.sources import read_table


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_day_spine_is_inclusive_and_empty_when_reversed(spark):
    days = [r.day for r in day_spine(spark, "20260430", "20260502").collect()]
    assert days == [datetime.date(2026, 4, 30), datetime.date(2026, 5, 1), datetime.date(2026, 5, 2)]
    assert day_spine(spark, "20260502", "20260430").count() == 0


def test_spines_keep_empty_periods(spark):
    df = spark.createDataFrame([(datetime.date(2026, 5, 1), "03"), (datetime.date(2026, 5, 1), "03")], "d date, h string")
    daily = daily_spine(df, F.col("d"), "20260430", "20260502", [F.count(F.lit(1)).alias("cnt")])
    assert sorted((str(r.day), r.cnt) for r in daily.collect()) == [
        ("2026-04-30", 0), ("2026-05-01", 2), ("2026-05-02", 0)
    ]
    hourly = hourly_spine(df, F.col("d"), F.col("h"), "20260501", "20260501", [F.count(F.lit(1)).alias("cnt")])
    got = {r.hour: r.cnt for r in hourly.collect()}
    assert len(got) == 24 and got["03"] == 2 and got["01"] == 0 and "24" in got
    assert hourly_spine(df, F.col("d"), F.col("h"), "20260502", "20260501", [F.count(F.lit(1)).alias("cnt")]).count() == 0


def test_backfill_replaces_only_target_days_and_reruns_cleanly(spark, data_root, scratch):
    assert target_days("20260514") == ["20260511"]
    assert target_days("20260301", lag_days=1, days=3) == ["20260226", "20260227", "20260228"]
    out = f"{scratch}/counts"
    stale = spark.createDataFrame([("pay", 999, "20260511"), ("pay", 7, "20260510")], "effect_type string, cnt bigint, day string")
    stale.write.partitionBy("day").parquet(out)
    scores = read_table(spark, f"{data_root}/odd", "conversion_scores")
    for _ in range(2):
        backfill_days(scores, "dt", conversion.daily_effect_counts, out, "20260514")
        back = spark.read.parquet(out)
        kept = back.where(F.col("day") == "20260510").collect()
        assert [(r.effect_type, r.cnt) for r in kept] == [("pay", 7)]
        fresh = Counter((r.effect_type, r.cnt) for r in back.where(F.col("day") == "20260511").collect())
        want = Counter(
            (r.effect_type, r.cnt)
            for r in scores.where(F.col("dt") == "20260511").groupBy("effect_type").agg(F.count(F.lit(1)).alias("cnt")).collect()
        )
        assert fresh == want


def test_day_partitioned_tables_are_pruned(spark, data_root, scratch):
    """Stored as dt= folders, day-scoped jobs read only their days."""
    root = f"{scratch}/by_day"
    for name in ("conversion_scores", "ad_log_lines"):
        read_table(spark, f"{data_root}/odd", name).write.partitionBy("dt").parquet(f"{root}/{name}.parquet")
    lines = read_table(spark, root, "ad_log_lines").where(F.col("dt").between("20260503", "20260506"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20260503" in plan
    got = rows_of(conversion.backfill_daily_counts(spark, root, out=f"{scratch}/counts"))
    want = rows_of(conversion.backfill_daily_counts(spark, f"{data_root}/odd", out=f"{scratch}/counts2"))
    assert got == want and got


def test_backfill_empties_a_target_day_without_rows(spark, scratch):
    out = f"{scratch}/counts"
    stale = spark.createDataFrame([("pay", 999, "20260511"), ("pay", 7, "20260510")], "effect_type string, cnt bigint, day string")
    stale.write.partitionBy("day").parquet(out)
    nothing = spark.createDataFrame([("pay", "20260509")], "effect_type string, dt string")
    from logframe.plans import conversion as conv

    backfill_days(nothing, "dt", conv.daily_effect_counts, out, "20260514")
    back = spark.read.schema("effect_type string, cnt bigint, day string").parquet(out)
    assert [(r.effect_type, r.cnt, r.day) for r in back.collect()] == [("pay", 7, "20260510")]
