"""Checks of delivery and experiments on the conversion-score table: do arms differ, does one creative take too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.functions.tags import first_tag_containing
from logframe.functions.times import day_text_to_date
from logframe.sources.tables import read_table
from logframe.sources.workspace import checkpoint_root

# Standard errors on each side of a 95 percent confidence interval.
WIDTH_95 = 1.96


def arm_score_significance(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment arm, its mean score against that of all other callbacks, with a 95 percent confidence interval.

    Scores of one creative are alike, so the interval treats creatives, not callbacks,
    as independent. All callbacks are reduced to one row per arm and creative, which is
    stored. The creatives outside an arm enter through sums over all creatives, so arms
    are never paired with creatives that they don't have.
    """
    scored = read_table(spark, root, "conversion_scores").where("abs(pcvr) < double('infinity')")
    rows = scored.select("trace_id", "creative_id", "ppsABTag", "pcvr").dropDuplicates(["trace_id"])
    checkpoint_root(spark)
    counts = (
        rows.groupBy(first_tag_containing("ppsABTag").alias("arm"), "creative_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("pcvr").alias("score"))
        .checkpoint()
    )
    size, mean = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.try_divide(F.sum("score"), F.sum("n")), F.lit(0.0))).first()
    # Scores count from the mean of all, which keeps the sums of squares exact.
    counts = counts.select("arm", "creative_id", "n", (F.col("score") - mean * F.col("n")).alias("score"))
    creatives = counts.groupBy("creative_id").agg(F.sum("n").alias("all_n"), F.sum("score").alias("all_score"))
    nn, ns, ss = creatives.agg(
        *[F.coalesce(F.sum(F.col(a).cast("double") * F.col(b)), F.lit(0.0)) for a, b in (("all_n", "all_n"), ("all_n", "all_score"), ("all_score", "all_score"))]
    ).first()

    arms = counts.where("arm != ''").groupBy("arm").agg(
        F.sum("n").alias("callbacks"), F.count(F.lit(1)).alias("creatives"), F.sum("score").alias("arm_score")
    )
    arms = arms.withColumns({"arm_mean": F.col("arm_score") / F.col("callbacks"), "rest": F.lit(size) - F.col("callbacks")})
    # All scores add up to nothing, so those of the rest are the arm's with the sign changed.
    arms = arms.withColumn("rest_mean", F.try_divide(-F.col("arm_score"), "rest"))
    outside = F.col("rest_mean") * F.col("all_n") - F.col("all_score")
    inside = (F.col("score") - F.col("n") * F.col("arm_mean")) / F.col("callbacks")
    remaining = F.col("rest_mean") * (F.col("all_n") - F.col("n")) - (F.col("all_score") - F.col("score"))
    corrections = (
        counts.join(arms, "arm").join(creatives, "creative_id")
        .groupBy("arm")
        .agg(F.sum(F.pow(inside + remaining / F.col("rest"), F.lit(2)) - F.pow(outside / F.col("rest"), F.lit(2))).alias("correction"))
    )
    everywhere = (F.pow("rest_mean", F.lit(2)) * nn - 2 * F.col("rest_mean") * ns + ss) / F.pow("rest", F.lit(2))
    error = F.sqrt(F.greatest(everywhere + F.col("correction"), F.lit(0.0)))
    diff = F.col("arm_mean") - F.col("rest_mean")
    return (
        arms.where("rest > 0").join(corrections, "arm")
        .select("arm", "callbacks", "creatives", "arm_mean", "rest_mean", diff.alias("diff"), (WIDTH_95 * error).alias("reach"))
        .unionByName(arms.where("rest = 0").select("arm", "callbacks", "creatives", "arm_mean"), allowMissingColumns=True)
        .select(
            "arm",
            "callbacks",
            "creatives",
            (F.col("arm_mean") + mean).alias("mean_pcvr"),
            (F.col("rest_mean") + mean).alias("rest_mean"),
            "diff",
            (F.col("diff") - F.col("reach")).alias("ci_low"),
            (F.col("diff") + F.col("reach")).alias("ci_high"),
        )
    )


def runaway_creatives(spark: SparkSession, root: str, limit: float = 0.01) -> DataFrame:
    """Per day, the creatives with more than ``limit`` of all callbacks, and their share the day before.

    ``prev_share`` is 0 if the creative had no callbacks that day, NULL if nobody had.
    Callbacks are counted per day and creative first; the windows run over these counts,
    at most one row a day for each creative.
    """
    callbacks = read_table(spark, root, "conversion_scores").select("trace_id", "dt", "creative_id").dropDuplicates(["trace_id"])
    counts = callbacks.groupBy("dt", "creative_id").agg(F.count(F.lit(1)).alias("callbacks"))
    day = day_text_to_date("dt")
    days = counts.groupBy("dt").agg(F.sum("callbacks").alias("total")).withColumn("day", day)
    # One row a day.
    day_before = F.lag("day").over(Window.orderBy("dt")) == F.date_sub("day", 1)
    days = days.withColumn("follows", F.coalesce(day_before, F.lit(False)))
    by_day = Window.partitionBy("creative_id").orderBy("dt")
    shares = counts.join(days, "dt").withColumn("share", F.col("callbacks") / F.col("total"))
    had_share = F.lag("day").over(by_day) == F.date_sub("day", 1)
    prev = F.when(had_share, F.lag("share").over(by_day)).when(F.col("follows"), 0.0)
    # A share of exactly the limit is not above it; comparing counts keeps rounding out.
    above = F.col("callbacks") > F.col("total") * F.lit(str(limit)).cast("decimal(10,9)")
    return shares.withColumn("prev_share", prev).where(above).select("dt", "creative_id", "callbacks", "share", "prev_share")


# Reference SQL (DuckDB).
ARM_SCORE_SIGNIFICANCE_SQL = """
WITH scored AS (
  SELECT any_value(creative_id) AS creative, any_value(pcvr) AS pcvr,
         any_value(coalesce(list_filter(string_split(ppsABTag, '#'), lambda x: contains(x, 'perfmThr_'))[1], '')) AS arm
  FROM conversion_scores WHERE isfinite(pcvr) GROUP BY trace_id
),
arms AS (
  SELECT a.arm, count(*) FILTER (s.arm = a.arm) AS n, count(*) FILTER (s.arm <> a.arm) AS rest,
         count(DISTINCT creative) FILTER (s.arm = a.arm) AS creatives,
         avg(pcvr) FILTER (s.arm = a.arm) AS mean, avg(pcvr) FILTER (s.arm <> a.arm) AS rest_mean
  FROM (SELECT DISTINCT arm FROM scored WHERE arm <> '') a CROSS JOIN scored s GROUP BY a.arm
),
weights AS (
  SELECT a.arm, creative, sum(CASE WHEN s.arm = a.arm THEN (pcvr - mean) / n ELSE (rest_mean - pcvr) / rest END) AS w
  FROM arms a CROSS JOIN scored s WHERE rest > 0 GROUP BY 1, 2
),
errors AS (SELECT arm, sqrt(sum(w * w)) AS s FROM weights GROUP BY 1)
SELECT arm, n::BIGINT AS callbacks, creatives::BIGINT AS creatives, mean AS mean_pcvr, rest_mean, mean - rest_mean AS diff,
       mean - rest_mean - 1.96 * s AS ci_low, mean - rest_mean + 1.96 * s AS ci_high
FROM arms LEFT JOIN errors USING (arm)
"""
RUNAWAY_CREATIVES_SQL = """
WITH counts AS (
  SELECT dt, creative_id, count(*) AS n
  FROM (SELECT any_value(dt) AS dt, any_value(creative_id) AS creative_id FROM conversion_scores GROUP BY trace_id) GROUP BY 1, 2
),
days AS (SELECT dt, strptime(dt, '%Y%m%d')::DATE AS day, sum(n) AS total FROM counts GROUP BY 1)
SELECT c.dt, c.creative_id, c.n::BIGINT AS callbacks, c.n / d.total AS share,
       CASE WHEN p.total IS NOT NULL THEN coalesce(b.n, 0) / p.total END AS prev_share
FROM counts c JOIN days d USING (dt) LEFT JOIN days p ON p.day = d.day - 1
LEFT JOIN counts b ON b.dt = p.dt AND b.creative_id = c.creative_id
WHERE c.n * 100 > d.total
"""
