"""Checks of the incoming logs: unusable ad-log lines, users shared between experiment arms, and user visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.functions.nested import parse_json
from logframe.functions.tags import first_tag_containing
from logframe.plans.ad_log import AD_LOG_RECORD_SCHEMA, creative_scores
from logframe.sources.tables import read_table
from logframe.sources.workspace import run_folder

# Classes of ad-log lines; a line belongs to the first that applies.
LINE_CLASSES = ("malformed", "no_req", "no_results", "no_scores", "usable")


def classify_lines(lines: DataFrame) -> DataFrame:
    """``dt, value, class, creative_rows``: what each ad-log line is good for and how many rows it flattens to."""
    groups = F.col("record.rsp.adResults")
    size = F.when(F.col("record.req").isNotNull(), F.size(creative_scores(groups)))
    line_class = (
        F.when(F.col("record").isNull(), "malformed")
        .when(F.col("record.req").isNull(), "no_req")
        .when(groups.isNull() | (F.size(groups) == 0), "no_results")
        .when(F.col("creative_rows") == 0, "no_scores")
        .otherwise("usable")
    )
    return (
        lines.select("dt", "value", parse_json("value", AD_LOG_RECORD_SCHEMA).alias("record"))
        .withColumn("creative_rows", F.coalesce(size, F.lit(0)))
        .select("dt", "value", line_class.alias("class"), "creative_rows")
    )


def ad_log_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per arrival day, ad-log lines by class and the rows they flatten to.

    Lines that are not usable are written unchanged to ``quarantine`` with their
    day and class, replacing what an earlier run left there. The log is parsed
    once: the class of every line, with the text of the unusable ones, is stored
    first, and both results come from that.
    """
    quarantine = quarantine or run_folder(spark, "ad_log_quarantine")
    classes = run_folder(spark, "ad_log_classes")
    lines = classify_lines(read_table(spark, root, "ad_log_lines"))
    lines.withColumn("value", F.when(F.col("class") != "usable", F.col("value"))).write.parquet(classes)
    lines = spark.read.parquet(classes)
    set_aside = lines.where("class != 'usable'").select("dt", "value", "class")
    set_aside.write.mode("overwrite").partitionBy("dt").parquet(quarantine)
    return lines.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("class") == name).alias(name) for name in LINE_CLASSES],
        F.sum("creative_rows").alias("creative_rows"),
    )


def arm_user_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment arm: requests, users, and the users who also appear under another arm.

    Each line gives its user and its request as two small rows. Their distinct
    values per arm serve all counts, so the log is read and parsed once.
    """
    record = parse_json("value", "req struct<req_id:string, user_id:string, ppsABTag:string>")
    lines = read_table(spark, root, "ad_log_lines").select(record.getField("req").alias("req"))
    lines = lines.select("req", first_tag_containing("req.ppsABTag").alias("arm"))
    found = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("req.user_id").alias("id")),
        F.struct(F.lit("request").alias("kind"), F.col("req.req_id").alias("id")),
    )
    counts = F.col("req.user_id").isNotNull() & (F.col("arm") != "")
    ids = lines.select("arm", F.explode(F.when(counts, found)).alias("found")).select("arm", "found.*")
    ids = ids.where(F.col("id").isNotNull()).distinct()
    ids = ids.withColumn("arms", F.count(F.lit(1)).over(Window.partitionBy("kind", "id")))
    user = F.col("kind") == "user"
    return (
        ids.groupBy("arm")
        .agg(
            F.count_if(~user).alias("requests"),
            F.count_if(user).alias("users"),
            F.count_if(user & (F.col("arms") > 1)).alias("shared_users"),
        )
        .withColumn("shared_share", F.col("shared_users") / F.col("users"))
    )


def rec_user_sessions(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Each user's visits: requests with no pause of more than ``gap`` seconds between them.

    Only a user's distinct request times are put in order, so even a user with a
    large part of all requests brings no more rows than the log's span has seconds.
    The requests are joined back by user and time.
    """
    records = (
        read_table(spark, root, "rec_log")
        .select(F.col("req.user.uid").alias("user_id"), "datetime", F.col("req.reqId").alias("req_id"))
        .dropna()
        .distinct()
    )
    at = F.col("datetime").cast("timestamp_ntz")
    in_order = Window.partitionBy("user_id").orderBy("datetime")
    pause = at - F.lag(at).over(in_order)
    same_visit = F.coalesce(pause <= F.make_dt_interval(secs=F.lit(gap)), F.lit(False))
    times = records.select("user_id", "datetime").distinct().withColumn("start", F.when(~same_visit, F.col("datetime")))
    times = times.select("user_id", "datetime", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        records.join(times, ["user_id", "datetime"])
        .groupBy("user_id", "session_start")
        .agg(F.max("datetime").alias("session_end"), F.count_distinct("req_id").alias("requests"))
    )


# Reference SQL (DuckDB).
AD_LOG_AUDIT_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS id, dt, CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END AS j
  FROM ad_log_lines
),
scores AS (
  SELECT id, count(*) AS n
  FROM (SELECT id, unnest(json_extract(j, '$.rsp.adResults[*].creativeScores[*]')) AS c FROM lines
        WHERE json_type(j, '$.req') = 'OBJECT')
  WHERE json_extract_string(c, '$.creative_id') IS NOT NULL AND json_extract_string(c, '$.pctr') IS NOT NULL
  GROUP BY id
),
classed AS (
  SELECT dt, coalesce(n, 0) AS n,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.req'), 'NULL') = 'NULL' THEN 'no_req'
              WHEN coalesce(json_array_length(j, '$.rsp.adResults'), 0) = 0 THEN 'no_results'
              WHEN n IS NULL THEN 'no_scores' ELSE 'usable' END AS class
  FROM lines LEFT JOIN scores USING (id)
)
SELECT dt, count(*)::BIGINT AS lines,
       count(*) FILTER (class = 'malformed')::BIGINT AS malformed, count(*) FILTER (class = 'no_req')::BIGINT AS no_req,
       count(*) FILTER (class = 'no_results')::BIGINT AS no_results, count(*) FILTER (class = 'no_scores')::BIGINT AS no_scores,
       count(*) FILTER (class = 'usable')::BIGINT AS usable, sum(n)::BIGINT AS creative_rows
FROM classed GROUP BY dt
"""

ARM_USER_OVERLAP_SQL = """
WITH lines AS (
  SELECT json_extract_string(j, '$.req.user_id') AS user_id, json_extract_string(j, '$.req.req_id') AS req_id,
         list_filter(string_split(json_extract_string(j, '$.req.ppsABTag'), '#'), lambda x: contains(x, 'perfmThr_'))[1] AS arm
  FROM (SELECT try_cast(value AS JSON) AS j FROM ad_log_lines) WHERE json_type(j) = 'OBJECT'
),
counting AS (SELECT * FROM lines WHERE user_id IS NOT NULL AND arm IS NOT NULL),
users AS (SELECT user_id, count(DISTINCT arm) > 1 AS shared FROM counting GROUP BY 1)
SELECT arm, count(DISTINCT req_id)::BIGINT AS requests, count(DISTINCT user_id)::BIGINT AS users,
       (count(DISTINCT user_id) FILTER (shared))::BIGINT AS shared_users,
       count(DISTINCT user_id) FILTER (shared) / count(DISTINCT user_id) AS shared_share
FROM counting JOIN users USING (user_id) GROUP BY 1
"""

REC_USER_SESSIONS_SQL = """
WITH records AS (
  SELECT req."user".uid AS user_id, datetime, req.reqId AS req_id FROM rec_log
  WHERE req."user".uid IS NOT NULL AND datetime IS NOT NULL AND req.reqId IS NOT NULL
),
marked AS (
  SELECT *, coalesce(epoch(datetime::TIMESTAMP) - lag(epoch(datetime::TIMESTAMP)) OVER w > 1800, true) AS first
  FROM records WINDOW w AS (PARTITION BY user_id ORDER BY datetime)
),
numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY user_id ORDER BY datetime) AS visit FROM marked
)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(DISTINCT req_id)::BIGINT AS requests
FROM numbered GROUP BY user_id, visit
"""
