"""Named log tables and their fixed schemas.

Jobs read a table as ``<root>/<name>.parquet`` (a file or a folder of part
files). Schemas are fixed rather than inferred, so a day whose data lacks a
field still reads (the field is NULL) and nested-column pruning works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Conversion scores: one predicted conversion rate per delivered callback.
CONVERSION_SCORES_SCHEMA = (
    "trace_id bigint, creative_id bigint, adgroup_id bigint, effect_type string, "
    "ppsABTag string, pcvr double, req_time bigint, extra_info string, "
    "creative_desc string, dt string"
)
# Raw ad-serving log: one JSON text line per request.
AD_LOG_LINES_SCHEMA = "value string, dt string"
# Recommendation request and response records.
REC_LOG_SCHEMA = (
    "datetime string, "
    "req struct<reqId:string, scene:string, user:struct<uid:string>, "
    "rec:struct<spm:string, extra:struct<scene_id:string, parent_item_id:string>>>, "
    "rsp struct<value:struct<data:array<struct<id:bigint, idStr:string>>, "
    "meta:struct<version:string>>>, "
    "attrs map<string,string>, dt string"
)
USER_PROFILES_SCHEMA = "user_id bigint, fids string, dt string"
PLACEMENT_STATS_SCHEMA = (
    "site_id bigint, slot_id bigint, adgroup_id bigint, rough_sort_cnt bigint, callback_cnt bigint, dt string"
)
INSTANCES_SCHEMA = "req_id string, item_id bigint, time bigint, is_positive boolean, dt string"
POSITIVE_LABELS_SCHEMA = "req_id string, item_id bigint, label_time bigint, source string, dt string"
CONTENT_EXPOSURE_SCHEMA = (
    "contend_id string, page_name string, task_id bigint, exposure_cnt bigint, click_cnt bigint, "
    "page_tags array<string>, rank_delta int, dt string"
)
SLOT_CATALOG_SCHEMA = "slot int, family string, owner string, active boolean"

SCHEMAS = {
    "conversion_scores": CONVERSION_SCORES_SCHEMA,
    "ad_log_lines": AD_LOG_LINES_SCHEMA,
    "rec_log": REC_LOG_SCHEMA,
    "user_profiles": USER_PROFILES_SCHEMA,
    "placement_stats": PLACEMENT_STATS_SCHEMA,
    "instances": INSTANCES_SCHEMA,
    "positive_labels": POSITIVE_LABELS_SCHEMA,
    "content_exposure": CONTENT_EXPOSURE_SCHEMA,
    "slot_catalog": SLOT_CATALOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema (inferred for unknown names)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
