"""The stored conversion table that reports read, and a daily check of its scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.functions.nested import parse_json
from logframe.functions.tags import first_tag_containing
from logframe.functions.text import split_item
from logframe.functions.times import local_day
from logframe.sources.tables import read_table
from logframe.sources.workspace import run_folder

DETAIL_SCHEMA = (
    "trace_id bigint, creative_id bigint, adgroup_id bigint, effect_type string, pcvr double, "
    "arm string, oid string, slot_id bigint, brand string, request_day string"
)


def conversion_details(scores: DataFrame) -> DataFrame:
    """One cleaned row per callback; redelivered copies are dropped after the wide text columns are gone."""
    parsed = scores.withColumn("extra", parse_json("extra_info", "oid string, slot_id bigint"))
    return parsed.select(
        "trace_id", "creative_id", "adgroup_id", "effect_type", "pcvr",
        first_tag_containing("ppsABTag").alias("arm"),
        "extra.oid", "extra.slot_id",
        split_item("creative_desc", "|", 0).alias("brand"),
        F.date_format(local_day("req_time"), "yyyyMMdd").alias("request_day"),
    ).dropDuplicates(["trace_id"])


def conversion_detail_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned conversion rows with one partition per request day, and read them back.

    Callbacks without a request time stay, in a partition of their own. A run
    replaces the whole table. Large days are spread over several files.
    """
    out = out or run_folder(spark, "conversion_details")
    details = conversion_details(read_table(spark, root, "conversion_scores")).hint("rebalance", "request_day")
    details.write.mode("overwrite").partitionBy("request_day").parquet(out)
    return spark.read.schema(DETAIL_SCHEMA).parquet(out)


def _score_range(score: str) -> Column:
    """A number that never falls as the score rises and splits the scores of a day into many ranges."""
    return F.coalesce(F.floor(F.ln(score) * 200), F.lit(-1_000_000))


def score_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per effect type and day, the Kolmogorov-Smirnov distance of its scores from those of the day before.

    Equal scores are counted first. The running counts come from sums over score
    ranges plus a running count within each range, so a busy effect type is not
    sorted in one task, and the distance is exact.
    """
    scored = read_table(spark, root, "conversion_scores").where(F.col("pcvr").isNotNull() & ~F.isnan("pcvr"))
    counts = scored.groupBy("effect_type", "dt", "pcvr").agg(F.count(F.lit(1)).alias("n"))
    next_day = F.lead("dt").over(Window.partitionBy("effect_type").orderBy("dt"))
    days = scored.select("effect_type", "dt").distinct()
    days = days.select(F.col("effect_type").alias("type"), F.col("dt").alias("day"), next_day.alias("next_day"))

    # Every count serves twice: for its own day and as the day before of the next one.
    none, no_day = F.lit(0).cast("bigint"), F.lit(None).cast("string")
    own = F.struct(F.col("dt").alias("dt"), F.col("n").alias("now"), none.alias("before"), no_day.alias("prev_dt"))
    following = F.struct(
        F.col("next_day").alias("dt"), none.alias("now"), F.col("n").alias("before"), F.col("dt").alias("prev_dt")
    )
    points = (
        counts.join(days, F.col("effect_type").eqNullSafe(F.col("type")) & (F.col("dt") == F.col("day")))
        .select("effect_type", "pcvr", F.explode(F.array(own, following)).alias("use"))
        .select("effect_type", "use.dt", _score_range("pcvr").alias("range"), "pcvr", "use.now", "use.before", "use.prev_dt")
        .where(F.col("dt").isNotNull())
        .groupBy("effect_type", "dt", "range", "pcvr")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("prev_dt").alias("prev_dt"))
    )

    group = Window.partitionBy("type", "day")
    lower = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        points.groupBy(F.col("effect_type").alias("type"), F.col("dt").alias("day"), F.col("range").alias("part"))
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("prev_dt").alias("prev_dt"))
        .select(
            "type", "day", "part",
            F.coalesce(F.sum("now").over(lower), none).alias("now_below"),
            F.coalesce(F.sum("before").over(lower), none).alias("before_below"),
            F.sum("now").over(group).alias("scored"),
            F.sum("before").over(group).alias("scored_before"),
            F.max("prev_dt").over(group).alias("previous"),
        )
    )
    same_range = (
        F.col("effect_type").eqNullSafe(F.col("type")) & (F.col("dt") == F.col("day")) & (F.col("range") == F.col("part"))
    )
    so_far = Window.partitionBy("effect_type", "dt", "range").orderBy("pcvr")
    share = (F.col("now_below") + F.sum("now").over(so_far)) / F.col("scored")
    share_before = F.try_divide(F.col("before_below") + F.sum("before").over(so_far), F.col("scored_before"))
    return (
        points.drop("prev_dt").join(ranges, same_range)
        .withColumn("distance", F.abs(share - share_before))
        .groupBy("effect_type", "dt")
        .agg(F.max("scored").alias("scored"), F.max("previous").alias("prev_dt"), F.max("distance").alias("drift"))
    )


# Reference SQL (DuckDB).
CONVERSION_DETAIL_TABLE_SQL = """
SELECT trace_id, creative_id, adgroup_id, effect_type, pcvr,
       coalesce(list_filter(string_split(ppsABTag, '#'), lambda x: contains(x, 'perfmThr_'))[1], '') AS arm,
       CASE WHEN json_valid(extra_info) THEN json_extract_string(extra_info, '$.oid') END AS oid,
       CASE WHEN json_valid(extra_info) THEN json_extract_string(extra_info, '$.slot_id')::BIGINT END AS slot_id,
       string_split(creative_desc, '|')[1] AS brand,
       strftime(make_timestamp(req_time * 1000000) + INTERVAL 8 HOUR, '%Y%m%d') AS request_day
FROM conversion_scores
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY dt) = 1
"""

SCORE_DRIFT_DAILY_SQL = """
WITH s AS (SELECT effect_type, dt, pcvr FROM conversion_scores WHERE pcvr IS NOT NULL AND NOT isnan(pcvr)),
days AS (
  SELECT effect_type, dt, count(*)::BIGINT AS scored, lag(dt) OVER (PARTITION BY effect_type ORDER BY dt) AS prev_dt
  FROM s GROUP BY 1, 2
),
points AS (
  SELECT DISTINCT d.*, s.pcvr AS x
  FROM days d JOIN s ON s.effect_type IS NOT DISTINCT FROM d.effect_type AND (s.dt = d.dt OR s.dt = d.prev_dt)
),
shares AS (
  SELECT p.effect_type, p.dt, p.scored, p.prev_dt, p.x,
         count(*) FILTER (s.dt = p.dt AND s.pcvr <= p.x) / count(*) FILTER (s.dt = p.dt) AS now,
         count(*) FILTER (s.dt = p.prev_dt AND s.pcvr <= p.x) / nullif(count(*) FILTER (s.dt = p.prev_dt), 0) AS before
  FROM points p JOIN s ON s.effect_type IS NOT DISTINCT FROM p.effect_type AND (s.dt = p.dt OR s.dt = p.prev_dt)
  GROUP BY ALL
)
SELECT effect_type, dt, scored, prev_dt, max(abs(now - before)) AS drift FROM shares GROUP BY ALL
"""
