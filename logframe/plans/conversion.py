"""Jobs over the conversion-score table (one predicted conversion rate per callback).

The headline job is the score-distribution report: per traffic flag (or
experiment arm) and effect type, the share of scores below each of four
thresholds. All thresholds are counted in one aggregation, which Spark
splits into a map-side partial step and a final step, so a runaway creative
or a hot effect type is reduced inside each task before anything shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.nested import parse_json, promote_json_fields
from logframe.functions.tags import (
    HUAWEI,
    HUOSHAN,
    first_tag_containing,
    flag_label,
    pattern_flag,
    regex_extract_tag,
)
from logframe.functions.text import concat_columns, replace_sentinel, split_item, substring_chars
from logframe.functions.times import epoch_to_local_text, hour_label, in_days, local_day
from logframe.operators.aggregates import (
    DEFAULT_THRESHOLDS,
    approx_quantiles,
    group_count_value,
    group_mean_count,
    pivot_first,
    threshold_ratios,
)
from logframe.operators.calendar import backfill_days, daily_spine, hourly_spine
from logframe.operators.filters import filter_like, filter_null, filter_sql
from logframe.operators.joins import join_lookup
from logframe.operators.json_schema import infer_json_fields
from logframe.operators.ordering import lag_diff, limit_rows
from logframe.operators.windows import rank_label
from logframe.sources.files import inline_table, repartition_rows, scan_json, sink_json
from logframe.sources.tables import CONVERSION_SCORES_SCHEMA, read_table
from logframe.sources.workspace import run_folder

# Effect types of the wide score table, in column order.
PIVOT_EFFECT_TYPES = ("activate", "register", "pay", "retain_1d", "download")
# Weight of each effect type in the weighted score.
EFFECT_WEIGHTS = (("activate", 1.0), ("register", 0.5), ("pay", 3.0), ("retain_1d", 0.8), ("download", 0.2))


def scores(spark: SparkSession, root: str) -> DataFrame:
    """The conversion-score table."""
    return read_table(spark, root, "conversion_scores")


def huoshan_flag(col: str = "ppsABTag"):
    """True when the tag names the Huoshan flow anywhere (case-sensitive); NULL for a NULL tag."""
    return pattern_flag(col, f"%{HUOSHAN}%")


def score_report(df: DataFrame, keys, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Share of ``pcvr`` strictly below each threshold per group, plus ``total_cnt``."""
    return threshold_ratios(df, keys, "pcvr", thresholds, scale=4, count_name="total_cnt")


def conversion_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score distribution per traffic flag (Huoshan or not) and effect type."""
    flagged = scores(spark, root).select(huoshan_flag().alias("is_huoshan"), "effect_type", "pcvr")
    return score_report(flagged, ["is_huoshan", "effect_type"])


def ab_arm_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score distribution per experiment arm (first tag token holding the arm marker) and effect type."""
    armed = scores(spark, root).select(first_tag_containing("ppsABTag").alias("ab_version"), "effect_type", "pcvr")
    return score_report(armed, ["ab_version", "effect_type"])


def ab_arm_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Score distribution per arrival day, experiment arm and effect type, to follow arms day by day."""
    armed = scores(spark, root).select("dt", first_tag_containing("ppsABTag").alias("ab_version"), "effect_type", "pcvr")
    return score_report(armed, ["dt", "ab_version", "effect_type"])


def pay_rows_above(spark: SparkSession, root: str) -> DataFrame:
    """Rows matching the SQL predicate ``effect_type = 'pay' AND pcvr > 0.05``."""
    return filter_sql(scores(spark, root), "effect_type = 'pay' AND pcvr > 0.05")


def lake_arm_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose tag matches ``LIKE '%perfmThr_Lake%'`` (``_`` matches any one character)."""
    return filter_like(scores(spark, root), "ppsABTag", "%perfmThr_Lake%")


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose score is present (NaN counts as present)."""
    return filter_null(scores(spark, root), "pcvr")


def unscored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rows whose score is missing; NaN is a value."""
    return filter_null(scores(spark, root), "pcvr", keep_null=True)


def score_columns(spark: SparkSession, root: str) -> DataFrame:
    """Chosen columns, ``pcvr`` renamed ``score`` by alias."""
    return scores(spark, root).select("trace_id", "creative_id", "effect_type", F.col("pcvr").alias("score"))


def any_hundred_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any 100 rows."""
    return limit_rows(scores(spark, root), 100)


def spread_rows(spark: SparkSession, root: str, partitions: int = 1000) -> DataFrame:
    """The table spread round-robin over exactly ``partitions`` partitions."""
    return repartition_rows(scores(spark, root), partitions)


def json_round_trip(spark: SparkSession, root: str, out: str | None = None, files: int = 10) -> DataFrame:
    """Write the table as Snappy JSON lines in ``files`` files (replacing ``out``) and read it back."""
    out = out or run_folder(spark, "conversion_json")
    sink_json(scores(spark, root), out, partitions=files, compression="snappy", mode="overwrite")
    return scan_json(spark, out, CONVERSION_SCORES_SCHEMA)


def description_chars(spark: SparkSession, root: str) -> DataFrame:
    """Characters 6 to 15 of the creative description."""
    df = scores(spark, root)
    return df.select("trace_id", "creative_desc", substring_chars("creative_desc", 6, 10).alias("second_name"))


def description_parts(spark: SparkSession, root: str) -> DataFrame:
    """Brand and campaign: the first two parts of the ``|``-delimited description."""
    df = scores(spark, root)
    return df.select(
        "trace_id", "creative_desc",
        split_item("creative_desc", "|", 0).alias("brand"),
        split_item("creative_desc", "|", 1).alias("campaign"),
    )


def effect_and_tag(spark: SparkSession, root: str) -> DataFrame:
    """Effect type and tag joined by a comma, NULLs left out."""
    return scores(spark, root).select("trace_id", concat_columns("effect_type", "ppsABTag", sep=",").alias("effect_tag"))


def marked_null_effects(spark: SparkSession, root: str) -> DataFrame:
    """Effect type with the literal text ``null`` replaced by ``hello_null``; real NULLs kept."""
    return scores(spark, root).select("trace_id", replace_sentinel("effect_type", "hello_null").alias("effect_type"))


def request_time_beijing(spark: SparkSession, root: str) -> DataFrame:
    """Request time as Beijing wall-clock text, the same in any session time zone."""
    df = scores(spark, root)
    return df.select("trace_id", "req_time", epoch_to_local_text("req_time").alias("bj_time"))


def flow_source_label(spark: SparkSession, root: str) -> DataFrame:
    """Huoshan flag and traffic-source label (Huoshan or Huawei) per row."""
    df = scores(spark, root).select("trace_id", "ppsABTag", huoshan_flag().alias("is_huoshan"))
    return df.withColumn("flow_source", flag_label("is_huoshan", HUOSHAN, HUAWEI))


def ab_version_regex(spark: SparkSession, root: str) -> DataFrame:
    """Arm by the pattern rule: from the marker up to the next ``#``."""
    df = scores(spark, root)
    return df.select("trace_id", "ppsABTag", regex_extract_tag("ppsABTag").alias("ab_version"))


def ab_version_token(spark: SparkSession, root: str) -> DataFrame:
    """Arm as the first whole ``#`` token containing the marker."""
    df = scores(spark, root)
    return df.select("trace_id", "ppsABTag", first_tag_containing("ppsABTag").alias("ab_version"))


def creative_score_means(spark: SparkSession, root: str) -> DataFrame:
    """Per creative: mean score and row count in one pass."""
    return group_mean_count(scores(spark, root), "creative_id", "pcvr", "avg_pcvr", "count")


def creative_activations(spark: SparkSession, root: str) -> DataFrame:
    """Per creative: rows whose effect type is exactly ``activate``."""
    return group_count_value(scores(spark, root), "creative_id", "effect_type", "activate", "activate_cnt")


def weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores joined to the inline effect-type weights, with ``weighted = pcvr * weight``."""
    weights = inline_table(spark, EFFECT_WEIGHTS, "effect_type string, weight double")
    joined = join_lookup(scores(spark, root), weights, "effect_type", len(EFFECT_WEIGHTS))
    return joined.select("trace_id", "effect_type", "pcvr", "weight", (F.col("pcvr") * F.col("weight")).alias("weighted"))


def first_score_per_type(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per creative: per listed effect type, the score of its row with the smallest trace id."""
    return pivot_first(scores(spark, root), "creative_id", "effect_type", "pcvr", "trace_id", PIVOT_EFFECT_TYPES)


def creative_rank_labels(spark: SparkSession, root: str) -> DataFrame:
    """``effect_type(rank)`` with the rank of the creative id within its ad group and effect type."""
    df = scores(spark, root).select("trace_id", "adgroup_id", "effect_type", "creative_id")
    return rank_label(df, ["adgroup_id", "effect_type"], "creative_id", "effect_type", "variant_rank")


def _score_order():
    return [F.col("req_time").asc_nulls_first(), F.col("trace_id").asc()]


def pcvr_lag_diff(spark: SparkSession, root: str) -> DataFrame:
    """Previous score and difference along one global (request time, trace id) order of all rows."""
    df = scores(spark, root).select("trace_id", "req_time", "pcvr")
    return lag_diff(df, "pcvr", _score_order(), prev_name="prev_pcvr", diff_name="diff")


def pcvr_lag_diff_per_creative(spark: SparkSession, root: str) -> DataFrame:
    """Previous score and difference within each creative's (request time, trace id) order."""
    df = scores(spark, root).select("creative_id", "trace_id", "req_time", "pcvr")
    return lag_diff(df, "pcvr", _score_order(), keys=["creative_id"], prev_name="prev_pcvr", diff_name="diff")


def daily_score_spine(spark: SparkSession, root: str, start: str = "20260428", end: str = "20260518") -> DataFrame:
    """Rows and distinct creatives per Beijing day of request time, every day of the range present."""
    df = scores(spark, root).where(in_days("req_time", start, end))
    aggs = [F.count(F.lit(1)).alias("cnt"), F.count_distinct("creative_id").alias("creatives")]
    return daily_spine(df, local_day("req_time"), start, end, aggs, name="day")


def hourly_score_spine(spark: SparkSession, root: str, start: str = "20260428", end: str = "20260518") -> DataFrame:
    """Rows per Beijing day and hour label (01..24) of request time, every hour of the range present."""
    df = scores(spark, root).where(in_days("req_time", start, end))
    return hourly_spine(df, local_day("req_time"), hour_label("req_time"), start, end, [F.count(F.lit(1)).alias("cnt")])


def daily_effect_counts(df: DataFrame) -> DataFrame:
    """Rows per arrival day and effect type, with the day as ``day``."""
    return df.groupBy(F.col("dt").alias("day"), "effect_type").agg(F.count(F.lit(1)).alias("cnt"))


def backfill_daily_counts(
    spark: SparkSession, root: str, out: str | None = None, as_of: str = "20260514", lag_days: int = 3, days: int = 1
) -> DataFrame:
    """Recount the days ending ``lag_days`` before ``as_of`` and replace only those day partitions in ``out``."""
    out = out or run_folder(spark, "daily_effect_counts")
    chosen = backfill_days(scores(spark, root), "dt", daily_effect_counts, out, as_of, lag_days, days, out_day="day")
    back = spark.read.schema("effect_type string, cnt bigint, day string").option("basePath", out).parquet(out)
    return back.where(F.col("day").isin(chosen)).select("day", "effect_type", "cnt")


def pcvr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th score percentiles per effect type (NaN and NULL ignored)."""
    return approx_quantiles(scores(spark, root), "effect_type", "pcvr", (0.5, 0.9, 0.99), 10000, ["p50", "p90", "p99"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). A ratio k/n rounded half away from zero to 4 places
# is computed exactly in integers: (20000k + n) div 2n, over 10000.

def _ratio_sql(t: float) -> str:
    name = "ratio_lt_" + repr(t).replace(".", "_")
    below = f"count(*) FILTER (WHERE pcvr < {t})"
    return (
        f"CASE WHEN {below} > 0 THEN ((20000 * {below} + count(*)) // (2 * count(*)))::DOUBLE / 10000 END AS {name}"
    )


_RATIOS_SQL = ",\n       ".join(_ratio_sql(t) for t in DEFAULT_THRESHOLDS)

CONVERSION_SCORE_REPORT_SQL = f"""
SELECT ppsABTag LIKE '%Huoshan%' AS is_huoshan, effect_type,
       {_RATIOS_SQL},
       count(*)::BIGINT AS total_cnt
FROM conversion_scores
GROUP BY 1, 2
"""

AB_ARM_SCORE_REPORT_SQL = f"""
SELECT coalesce(list_filter(string_split(ppsABTag, '#'), lambda x: contains(x, 'perfmThr_'))[1], '') AS ab_version,
       effect_type,
       {_RATIOS_SQL},
       count(*)::BIGINT AS total_cnt
FROM conversion_scores
GROUP BY 1, 2
"""

AB_ARM_DAILY_REPORT_SQL = f"""
SELECT dt,
       coalesce(list_filter(string_split(ppsABTag, '#'), lambda x: contains(x, 'perfmThr_'))[1], '') AS ab_version,
       effect_type,
       {_RATIOS_SQL},
       count(*)::BIGINT AS total_cnt
FROM conversion_scores
GROUP BY 1, 2, 3
"""

PAY_ROWS_ABOVE_SQL = "SELECT * FROM conversion_scores WHERE effect_type = 'pay' AND pcvr > 0.05"
LAKE_ARM_ROWS_SQL = "SELECT * FROM conversion_scores WHERE ppsABTag LIKE '%perfmThr_Lake%'"
UNSCORED_ROWS_SQL = "SELECT * FROM conversion_scores WHERE pcvr IS NULL"
SCORED_ROWS_SQL = "SELECT * FROM conversion_scores WHERE pcvr IS NOT NULL"
SCORE_COLUMNS_SQL = "SELECT trace_id, creative_id, effect_type, pcvr AS score FROM conversion_scores"
ALL_SCORE_ROWS_SQL = "SELECT * FROM conversion_scores"
DESCRIPTION_CHARS_SQL = """
SELECT trace_id, creative_desc, substring(creative_desc, 6, 10) AS second_name FROM conversion_scores
"""
DESCRIPTION_PARTS_SQL = """
SELECT trace_id, creative_desc,
       string_split(creative_desc, '|')[1] AS brand,
       string_split(creative_desc, '|')[2] AS campaign
FROM conversion_scores
"""
EFFECT_AND_TAG_SQL = "SELECT trace_id, concat_ws(',', effect_type, ppsABTag) AS effect_tag FROM conversion_scores"
MARKED_NULL_EFFECTS_SQL = """
SELECT trace_id, CASE WHEN effect_type = 'null' THEN 'hello_null' ELSE effect_type END AS effect_type
FROM conversion_scores
"""
REQUEST_TIME_BEIJING_SQL = """
SELECT trace_id, req_time,
       strftime(make_timestamp(req_time * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS bj_time
FROM conversion_scores
"""
FLOW_SOURCE_LABEL_SQL = """
SELECT trace_id, ppsABTag, ppsABTag LIKE '%Huoshan%' AS is_huoshan,
       CASE WHEN ppsABTag LIKE '%Huoshan%' THEN 'Huoshan' ELSE 'Huawei' END AS flow_source
FROM conversion_scores
"""
AB_VERSION_REGEX_SQL = """
SELECT trace_id, ppsABTag, regexp_extract(ppsABTag, '(?s)(perfmThr.*?)#', 1) AS ab_version FROM conversion_scores
"""
AB_VERSION_TOKEN_SQL = """
SELECT trace_id, ppsABTag,
       coalesce(list_filter(string_split(ppsABTag, '#'), lambda x: contains(x, 'perfmThr_'))[1], '') AS ab_version
FROM conversion_scores
"""
CREATIVE_SCORE_MEANS_SQL = """
SELECT creative_id, avg(pcvr) AS avg_pcvr, count(*)::BIGINT AS count FROM conversion_scores GROUP BY 1
"""
CREATIVE_ACTIVATIONS_SQL = """
SELECT creative_id, (count(*) FILTER (WHERE effect_type = 'activate'))::BIGINT AS activate_cnt
FROM conversion_scores GROUP BY 1
"""
WEIGHTED_SCORES_SQL = """
SELECT trace_id, c.effect_type, pcvr, weight, pcvr * weight AS weighted
FROM conversion_scores c
JOIN (VALUES ('activate', 1.0::DOUBLE), ('register', 0.5), ('pay', 3.0), ('retain_1d', 0.8), ('download', 0.2))
     AS w(effect_type, weight) ON c.effect_type = w.effect_type
"""
FIRST_SCORE_PER_TYPE_SQL = """
SELECT creative_id,
       first(pcvr ORDER BY trace_id) FILTER (WHERE effect_type = 'activate') AS activate,
       first(pcvr ORDER BY trace_id) FILTER (WHERE effect_type = 'register') AS register,
       first(pcvr ORDER BY trace_id) FILTER (WHERE effect_type = 'pay') AS pay,
       first(pcvr ORDER BY trace_id) FILTER (WHERE effect_type = 'retain_1d') AS retain_1d,
       first(pcvr ORDER BY trace_id) FILTER (WHERE effect_type = 'download') AS download
FROM conversion_scores GROUP BY 1
"""
CREATIVE_RANK_LABELS_SQL = """
SELECT trace_id, adgroup_id, effect_type, creative_id,
       coalesce(effect_type, '') || '(' ||
       (rank() OVER (PARTITION BY adgroup_id, effect_type ORDER BY creative_id))::VARCHAR || ')' AS variant_rank
FROM conversion_scores
"""
PCVR_LAG_DIFF_SQL = """
SELECT trace_id, req_time, pcvr, prev_pcvr,
       CASE WHEN pcvr IS NULL OR prev_pcvr IS NULL THEN 0 ELSE pcvr - prev_pcvr END AS diff
FROM (SELECT trace_id, req_time, pcvr,
             lag(pcvr) OVER (ORDER BY req_time ASC NULLS FIRST, trace_id) AS prev_pcvr
      FROM conversion_scores)
"""
PCVR_LAG_DIFF_PER_CREATIVE_SQL = """
SELECT creative_id, trace_id, req_time, pcvr, prev_pcvr,
       CASE WHEN pcvr IS NULL OR prev_pcvr IS NULL THEN 0 ELSE pcvr - prev_pcvr END AS diff
FROM (SELECT creative_id, trace_id, req_time, pcvr,
             lag(pcvr) OVER (PARTITION BY creative_id ORDER BY req_time ASC NULLS FIRST, trace_id) AS prev_pcvr
      FROM conversion_scores)
"""
_BEIJING_TS = "(make_timestamp(req_time * 1000000) + INTERVAL 8 HOUR)"
DAILY_SCORE_SPINE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-04-28', DATE '2026-05-18', INTERVAL 1 DAY) t(d)
),
agg AS (
  SELECT CAST({_BEIJING_TS} AS DATE) AS day, count(*) AS cnt, count(DISTINCT creative_id) AS creatives
  FROM conversion_scores WHERE req_time IS NOT NULL GROUP BY 1
)
SELECT day, coalesce(cnt, 0)::BIGINT AS cnt, coalesce(creatives, 0)::BIGINT AS creatives
FROM days LEFT JOIN agg USING (day)
"""
HOURLY_SCORE_SPINE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-04-28', DATE '2026-05-18', INTERVAL 1 DAY) t(d)
),
hours AS (SELECT lpad(h::VARCHAR, 2, '0') AS hour FROM range(1, 25) t(h)),
agg AS (
  SELECT CAST({_BEIJING_TS} AS DATE) AS day, lpad((hour({_BEIJING_TS}) + 1)::VARCHAR, 2, '0') AS hour,
         count(*) AS cnt
  FROM conversion_scores WHERE req_time IS NOT NULL GROUP BY 1, 2
)
SELECT day, hour, coalesce(cnt, 0)::BIGINT AS cnt
FROM days CROSS JOIN hours LEFT JOIN agg USING (day, hour)
"""
BACKFILL_DAILY_COUNTS_SQL = """
SELECT dt AS day, effect_type, count(*)::BIGINT AS cnt FROM conversion_scores WHERE dt = '20260511' GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# The JSON ``extra_info`` column.

# Typed fields read from ``extra_info``.
EXTRA_INFO_SCHEMA = "oid string, slot_id bigint, bid double"


def extra_info_fields(spark: SparkSession, root: str) -> DataFrame:
    """Merged schema of ``extra_info`` over all rows, one row per top-level field."""
    return infer_json_fields(scores(spark, root).select("extra_info"), "extra_info")


def parsed_extra_info(spark: SparkSession, root: str) -> DataFrame:
    """``extra_info`` parsed into ``struct<oid, slot_id, bid>`` with a given schema; malformed text has NULL fields."""
    malformed = F.when(F.col("extra_info").isNotNull(), F.from_json(F.lit("{}"), EXTRA_INFO_SCHEMA))
    extra = F.coalesce(parse_json("extra_info", EXTRA_INFO_SCHEMA), malformed)
    return scores(spark, root).select("trace_id", extra.alias("extra"))


def promoted_extra_info(spark: SparkSession, root: str) -> DataFrame:
    """``oid`` (text as written) and ``slot_id`` lifted from ``extra_info`` to top-level columns."""
    df = scores(spark, root)
    return promote_json_fields(df, "extra_info", "oid string, slot_id bigint", ["oid", "slot_id"], keep=["trace_id"])


_OBJECT = "json_valid(extra_info) AND json_type(extra_info) = 'OBJECT'"
_OID_SQL = f"CASE WHEN {_OBJECT} THEN json_extract_string(extra_info, '$.oid') END"
_SLOT_SQL = (
    f"CASE WHEN {_OBJECT} AND json_type(extra_info, '$.slot_id') IN ('UBIGINT', 'BIGINT') "
    "THEN json_extract_string(extra_info, '$.slot_id')::BIGINT END"
)
_BID_SQL = (
    f"CASE WHEN {_OBJECT} AND json_type(extra_info, '$.bid') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
    "THEN json_extract_string(extra_info, '$.bid')::DOUBLE END"
)
PARSED_EXTRA_INFO_SQL = f"""
SELECT trace_id,
       CASE WHEN extra_info IS NOT NULL THEN {{'oid': {_OID_SQL}, 'slot_id': {_SLOT_SQL}, 'bid': {_BID_SQL}}} END AS extra
FROM conversion_scores
"""
PROMOTED_EXTRA_INFO_SQL = f"""
SELECT trace_id, {_OID_SQL} AS oid, {_SLOT_SQL} AS slot_id FROM conversion_scores
"""


def arm_pcvr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th score percentiles per experiment arm (first token holding the marker)."""
    armed = scores(spark, root).select(first_tag_containing("ppsABTag").alias("ab_version"), "pcvr")
    return approx_quantiles(armed, "ab_version", "pcvr", (0.5, 0.9, 0.99), 10000, ["p50", "p90", "p99"])


def slot_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ad slot named in ``extra_info`` and effect type: rows, scored rows and mean score.

    The slot comes from parsing ``extra_info`` once; rows whose JSON is
    missing, malformed or has no ``slot_id`` form the NULL slot. NaN scores
    count as rows but not as scored rows.
    """
    rows = scores(spark, root).select("extra_info", "effect_type", "pcvr")
    df = promote_json_fields(rows, "extra_info", "slot_id bigint", ["slot_id"], keep=["effect_type", "pcvr"])
    pcvr = F.col("pcvr")
    scored = F.when(~F.isnan(pcvr), pcvr)
    return df.groupBy("slot_id", "effect_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count(scored).alias("scored_rows"), F.avg(scored).alias("mean_pcvr")
    )


SLOT_SCORE_SUMMARY_SQL = f"""
SELECT {_SLOT_SQL} AS slot_id, effect_type, count(*)::BIGINT AS rows,
       count(CASE WHEN NOT isnan(pcvr) THEN pcvr END)::BIGINT AS scored_rows,
       avg(CASE WHEN NOT isnan(pcvr) THEN pcvr END) AS mean_pcvr
FROM conversion_scores GROUP BY 1, 2
"""
