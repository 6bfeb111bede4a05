"""Jobs that join exposed items, reported conversions and recommendation requests for model training.

Each table is reduced to one row per key or request before a join, so repeated
rows change nothing and busy requests do not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.plans.instances import INSTANCE_KEY, instances, label_keys, labels
from logframe.plans.rec_log import rec_log_guard
from logframe.sources.tables import read_table
from logframe.sources.workspace import run_folder


def labelled_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed positives (label 1) and clear negatives (label 0) with their request's user, scene and version.

    A key is positive if it has a positive row and a reported conversion, and
    negative if it has neither but a negative row. All others are in doubt and left
    out. Of a request's differing records the greatest one serves.
    """
    keys = instances(spark, root).groupBy(*INSTANCE_KEY).agg(
        F.max(F.when(F.col("is_positive"), F.col("time"))).alias("positive_time"),
        F.max(F.when(~F.col("is_positive"), F.col("time"))).alias("negative_time"),
    )
    positive = F.col("positive_time").isNotNull() & F.col("confirmed").isNotNull()
    negative = F.col("positive_time").isNull() & F.col("confirmed").isNull() & F.col("negative_time").isNotNull()
    decided = (
        keys.join(label_keys(spark, root).withColumn("confirmed", F.lit(True)), INSTANCE_KEY, "left")
        .withColumn("label", F.when(positive, 1).when(negative, 0))
        .where(F.col("label").isNotNull())
        .select(*INSTANCE_KEY, "label", F.coalesce("positive_time", "negative_time").alias("time"))
    )
    context = F.struct(
        F.col("req.user.uid").alias("user_id"),
        F.col("req.scene").alias("scene"),
        F.col("rsp.value.meta.version").alias("version"),
    )
    requests = (
        read_table(spark, root, "rec_log")
        .where(F.col("req.reqId").isNotNull())
        .groupBy(F.col("req.reqId").alias("req_id"))
        .agg(F.max(context).alias("request"))
    )
    return decided.join(requests, "req_id", "left").select(*INSTANCE_KEY, "label", "time", "request.*")


def rec_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per scene and ranking version: requests, exposed items, positive items and confirmed conversions."""
    requests = (
        read_table(spark, root, "rec_log")
        .where(rec_log_guard())
        .select(
            F.col("req.scene").alias("scene"),
            F.col("rsp.value.meta.version").alias("version"),
            F.col("req.reqId").alias("req_id"),
        )
        .distinct()
    )
    keys = instances(spark, root).groupBy(*INSTANCE_KEY).agg(
        F.coalesce(F.bool_or("is_positive"), F.lit(False)).alias("positive")
    )
    per_request = (
        keys.join(label_keys(spark, root).withColumn("confirmed", F.lit(True)), INSTANCE_KEY, "left")
        .groupBy("req_id")
        .agg(
            F.count(F.lit(1)).alias("exposed"),
            F.count_if("positive").alias("positives"),
            F.count_if(F.col("positive") & F.col("confirmed").isNotNull()).alias("confirmed"),
        )
    )
    steps = ["exposed", "positives", "confirmed"]
    return (
        requests.join(per_request, "req_id", "left")
        .groupBy("scene", "version")
        .agg(F.count(F.lit(1)).alias("requests"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in steps])
        .withColumn("positive_rate", F.try_divide("positives", "exposed"))
        .withColumn("confirmed_rate", F.try_divide("confirmed", "positives"))
    )


def label_delay_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per label source, the share of conversions reported within each number of hours after the exposure."""
    exposed = instances(spark, root).groupBy(*INSTANCE_KEY).agg(F.min("time").alias("time"))
    reported = labels(spark, root).groupBy("source", *INSTANCE_KEY).agg(F.min("label_time").alias("label_time"))
    delay = F.col("label_time") - F.col("time")
    hours = F.expr("delay - pmod(delay, 3600)") / 3600
    curve = (
        reported.join(exposed, INSTANCE_KEY)
        .select("source", delay.alias("delay"))
        .groupBy("source", hours.cast("bigint").alias("delay_hours"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    # One row per source and hour is left.
    source = Window.partitionBy("source")
    share = F.sum("keys").over(source.orderBy("delay_hours")) / F.sum("keys").over(source)
    return curve.withColumn("cum_share", share)


def training_join_audit(spark: SparkSession, root: str, orphans: str | None = None) -> DataFrame:
    """Per arrival day, exposed keys without a request record and reported keys without an exposure.

    The keys that lack their other record are written to ``orphans``, one folder a day,
    replacing what an earlier run left there. The check of every key is stored first, with
    the text of orphans only, and both results come from that.
    """
    orphans, checked = orphans or run_folder(spark, "training_orphans"), run_folder(spark, "training_keys")
    exposed = instances(spark, root).select("dt", *INSTANCE_KEY).distinct()
    converted = labels(spark, root).select("dt", *INSTANCE_KEY).distinct()
    known = read_table(spark, root, "rec_log").select(F.col("req.reqId").alias("req_id")).distinct().withColumn("found", F.lit(True))
    shown = instances(spark, root).select(*INSTANCE_KEY).distinct().withColumn("found", F.lit(True))
    keys = (
        exposed.join(known, "req_id", "left").withColumn("record", F.lit("exposure"))
        .unionByName(converted.join(shown, INSTANCE_KEY, "left").withColumn("record", F.lit("conversion")))
    )
    lacks = F.when(F.col("found").isNull(), F.when(F.col("record") == "exposure", "request").otherwise("exposure"))
    keys.withColumn("lacks", lacks).select(
        "dt", "record", "lacks", *[F.when(F.col("lacks").isNotNull(), F.col(c)).alias(c) for c in INSTANCE_KEY]
    ).write.parquet(checked)
    keys = spark.read.parquet(checked)
    keys.where("lacks is not null").select("dt", *INSTANCE_KEY, "lacks").write.mode("overwrite").partitionBy("dt").parquet(orphans)
    return keys.groupBy("dt").agg(
        F.count_if(F.col("record") == "exposure").alias("exposed"),
        F.count_if(F.col("lacks") == "request").alias("no_request"),
        F.count_if(F.col("record") == "conversion").alias("converted"),
        F.count_if(F.col("lacks") == "exposure").alias("no_exposure"),
    )


# Reference SQL (DuckDB).
TRAINING_JOIN_AUDIT_SQL = """
WITH exposed AS (
  SELECT dt, count(*) AS n, count(*) FILTER (req_id NOT IN (SELECT req.reqId FROM rec_log WHERE req.reqId IS NOT NULL)) AS lacking
  FROM (SELECT DISTINCT dt, req_id, item_id FROM instances) GROUP BY 1
),
converted AS (
  SELECT dt, count(*) AS n, count(*) FILTER ((req_id, item_id) NOT IN (SELECT (req_id, item_id) FROM instances)) AS lacking
  FROM (SELECT DISTINCT dt, req_id, item_id FROM positive_labels) GROUP BY 1
)
SELECT dt, coalesce(e.n, 0)::BIGINT AS exposed, coalesce(e.lacking, 0)::BIGINT AS no_request,
       coalesce(c.n, 0)::BIGINT AS converted, coalesce(c.lacking, 0)::BIGINT AS no_exposure
FROM exposed e FULL JOIN converted c USING (dt)
"""
LABELLED_TRAINING_SET_SQL = """
WITH keys AS (
  SELECT req_id, item_id, max(time) FILTER (is_positive) AS yes, max(time) FILTER (NOT is_positive) AS no,
         (req_id, item_id) IN (SELECT (req_id, item_id) FROM positive_labels) AS reported
  FROM instances GROUP BY 1, 2
),
requests AS (
  SELECT req.reqId AS req_id, req."user".uid AS user_id, req.scene AS scene, rsp.value.meta.version AS version
  FROM rec_log WHERE req.reqId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY req.reqId ORDER BY req."user".uid DESC NULLS LAST,
          req.scene DESC NULLS LAST, rsp.value.meta.version DESC NULLS LAST) = 1
)
SELECT k.req_id, item_id, CASE WHEN reported THEN 1 ELSE 0 END AS label, coalesce(yes, no) AS time,
       user_id, scene, version
FROM keys k LEFT JOIN requests USING (req_id)
WHERE (yes IS NOT NULL AND reported) OR (yes IS NULL AND no IS NOT NULL AND NOT reported)
"""

REC_CONVERSION_FUNNEL_SQL = """
WITH requests AS (
  SELECT DISTINCT req.scene AS scene, rsp.value.meta.version AS version, req.reqId AS req_id FROM rec_log
  WHERE req.reqId IS NOT NULL AND req.rec.extra IS NOT NULL AND rsp.value.data IS NOT NULL AND rsp.value.meta IS NOT NULL
),
keys AS (
  SELECT req_id, item_id, coalesce(bool_or(is_positive), false) AS positive,
         (req_id, item_id) IN (SELECT (req_id, item_id) FROM positive_labels) AS reported
  FROM instances GROUP BY 1, 2
),
counts AS (
  SELECT scene, version, count(DISTINCT r.req_id)::BIGINT AS requests, count(k.req_id)::BIGINT AS exposed,
         count(*) FILTER (positive)::BIGINT AS positives, count(*) FILTER (positive AND reported)::BIGINT AS confirmed
  FROM requests r LEFT JOIN keys k ON r.req_id = k.req_id GROUP BY 1, 2
)
SELECT *, positives / nullif(exposed, 0) AS positive_rate, confirmed / nullif(positives, 0) AS confirmed_rate FROM counts
"""

LABEL_DELAY_CURVE_SQL = """
WITH delays AS (
  SELECT source, floor((min(label_time) - any_value(first_time)) / 3600)::BIGINT AS delay_hours
  FROM positive_labels JOIN (SELECT req_id, item_id, min(time) AS first_time FROM instances GROUP BY 1, 2)
       USING (req_id, item_id)
  GROUP BY source, req_id, item_id
),
curve AS (SELECT source, delay_hours, count(*)::BIGINT AS keys FROM delays GROUP BY 1, 2)
SELECT *, sum(keys) OVER (PARTITION BY source ORDER BY delay_hours) / sum(keys) OVER (PARTITION BY source) AS cum_share
FROM curve
"""
