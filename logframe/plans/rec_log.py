"""Recommendation-log jobs.

A record holds the request context (``req``), the returned items
(``rsp.value.data``) and device attributes (``attrs``). The table is read
with its fixed nested schema, so days lacking a field still read and Spark
prunes the nested columns a job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.nested import map_value, nested_field
from logframe.operators.filters import filter_contains_any, matching_values
from logframe.operators.reshape import explode_map
from logframe.sources.files import scan_json
from logframe.sources.tables import REC_LOG_SCHEMA, read_table
from logframe.sources.workspace import checkpoint_root

FLAT_REC_LOG_COLUMNS = [
    "req_id", "user_id", "scene_id", "scene", "origin_item_id", "parent_item_id", "item_id", "spm", "version", "datetime",
]
# Needles of the request-id screen.
REQUEST_ID_NEEDLES = ("0a1", "ffe", "c0de")


def rec_log_guard():
    """The six required fields of a usable record (a NULL ``req`` or ``rsp`` fails them too)."""
    required = ["rsp.value", "rsp.value.data", "rsp.value.meta", "req.rec", "req.rec.extra", "req.reqId"]
    cond = None
    for path in required:
        term = nested_field(path).isNotNull()
        cond = term if cond is None else (cond & term)
    return cond


def flatten_rec_log(df: DataFrame) -> DataFrame:
    """One row per returned item of every record passing the guards.

    An empty item list gives no rows; a NULL item gives a row with NULL item
    fields; a NULL ``req.user`` gives a NULL ``user_id``. Values are copied
    unchanged. Filter and generator run in one stage, no shuffle.
    """
    kept = df.where(rec_log_guard())
    items = kept.select(
        F.col("req.reqId").alias("req_id"),
        F.col("req.user.uid").alias("user_id"),
        F.col("req.rec.extra.scene_id").alias("scene_id"),
        F.col("req.scene").alias("scene"),
        F.col("req.rec.extra.parent_item_id").alias("parent_item_id"),
        F.col("req.rec.spm").alias("spm"),
        F.col("rsp.value.meta.version").alias("version"),
        F.col("datetime"),
        F.explode(F.col("rsp.value.data")).alias("_lf_item"),
    )
    return items.select(
        "req_id", "user_id", "scene_id", "scene",
        F.col("_lf_item.idStr").alias("origin_item_id"),
        "parent_item_id",
        F.col("_lf_item.id").alias("item_id"),
        "spm", "version", "datetime",
    )


def read_rec_log_json(spark: SparkSession, path) -> DataFrame:
    """Recommendation records stored as JSON lines, read with the fixed nested schema (nothing inferred)."""
    return scan_json(spark, path, REC_LOG_SCHEMA)


def rec_log_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every record of the recommendation log into one row per returned item."""
    return flatten_rec_log(read_table(spark, root, "rec_log"))


def rec_item_exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scene and item: times returned and distinct requests returning it.

    The distinct count is planned as a first aggregation on (scene, item,
    request), which spreads a hot item over many tasks before the final one.
    """
    flat = flatten_rec_log(read_table(spark, root, "rec_log")).where(F.col("item_id").isNotNull())
    return flat.groupBy("scene", "item_id").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_distinct("req_id").alias("requests")
    )


def items_returned_together(spark: SparkSession, root: str, least: int = 5) -> DataFrame:
    """Pairs of items returned by at least ``least`` common requests, and how much more often than chance.

    Items of fewer requests can't be in such a pair and are left out before the pairs are
    made. Pairs are made inside each request and summed before they are shuffled, so no
    item, however common, is joined with itself.
    """
    checkpoint_root(spark)
    flat = flatten_rec_log(read_table(spark, root, "rec_log")).where(F.col("item_id").isNotNull())
    returned = flat.select("req_id", "item_id").distinct().checkpoint()
    requests = returned.select("req_id").distinct().count()
    items = returned.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    item = F.struct("item_id", "n")
    responses = returned.join(items, "item_id").groupBy("req_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    first = responses.select("items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("b"))
    return (
        pairs.groupBy(F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("requests") >= least)
        .select("item_a", "item_b", "requests", (F.col("requests") / F.col("n_a") * requests / F.col("n_b")).alias("lift"))
    )


def record_fields(spark: SparkSession, root: str) -> DataFrame:
    """Request id, scene id (two struct levels down) and the ``os`` attribute of every record."""
    rec = read_table(spark, root, "rec_log")
    return rec.select(
        nested_field("req.reqId").alias("req_id"),
        nested_field("req.rec.extra.scene_id").alias("scene_id"),
        map_value("attrs", "os").alias("os"),
        "dt",
    )


def device_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per device attribute entry of each record, with its request id."""
    rec = read_table(spark, root, "rec_log")
    return explode_map(rec, "attrs", keep=[F.col("req.reqId").alias("req_id")])


def records_with_request_ids(spark: SparkSession, root: str, needles: Sequence[str] = REQUEST_ID_NEEDLES) -> DataFrame:
    """Records whose request id contains any of ``needles`` literally."""
    return filter_contains_any(read_table(spark, root, "rec_log"), "req.reqId", needles)


def request_ids_containing(spark: SparkSession, root: str, needle: str = "fe") -> DataFrame:
    """Only the request ids that contain ``needle``, one row per record."""
    return matching_values(read_table(spark, root, "rec_log"), "req.reqId", needle, name="req_id")


# Reference SQL (DuckDB) for the flattened recommendation log.
REC_LOG_FLAT_SQL = """
WITH kept AS (
  SELECT * FROM rec_log
  WHERE rsp.value IS NOT NULL AND rsp.value.data IS NOT NULL AND rsp.value.meta IS NOT NULL
    AND req.rec IS NOT NULL AND req.rec.extra IS NOT NULL AND req.reqId IS NOT NULL
),
items AS (SELECT *, unnest(rsp.value.data) AS it FROM kept)
SELECT req.reqId AS req_id, req."user".uid AS user_id, req.rec.extra.scene_id AS scene_id,
       req.scene AS scene, it.idStr AS origin_item_id, req.rec.extra.parent_item_id AS parent_item_id,
       it.id AS item_id, req.rec.spm AS spm, rsp.value.meta.version AS version, datetime
FROM items
"""

REC_ITEM_EXPOSURE_COUNTS_SQL = """
SELECT scene, item_id, count(*)::BIGINT AS exposures, count(DISTINCT req_id)::BIGINT AS requests
FROM (""" + REC_LOG_FLAT_SQL + """) WHERE item_id IS NOT NULL GROUP BY scene, item_id
"""

ITEMS_RETURNED_TOGETHER_SQL = """
WITH returned AS (SELECT DISTINCT req_id, item_id FROM (""" + REC_LOG_FLAT_SQL + """) WHERE item_id IS NOT NULL),
items AS (SELECT item_id, count(*) AS n FROM returned GROUP BY 1)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS requests,
       count(*) * (SELECT count(DISTINCT req_id) FROM returned) / (any_value(x.n) * any_value(y.n)) AS lift
FROM returned a JOIN returned b ON a.req_id = b.req_id AND a.item_id < b.item_id
JOIN items x ON x.item_id = a.item_id JOIN items y ON y.item_id = b.item_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

RECORD_FIELDS_SQL = """
SELECT req.reqId AS req_id, req.rec.extra.scene_id AS scene_id, attrs['os'] AS os, dt FROM rec_log
"""

DEVICE_ATTRIBUTES_SQL = """
SELECT req.reqId AS req_id, e.key AS key, e.value AS value
FROM (SELECT req, unnest(map_entries(attrs)) AS e FROM rec_log)
"""

RECORDS_WITH_REQUEST_IDS_SQL = """
SELECT * FROM rec_log
WHERE contains(req.reqId, '0a1') OR contains(req.reqId, 'ffe') OR contains(req.reqId, 'c0de')
"""

REQUEST_IDS_CONTAINING_SQL = """
SELECT req.reqId AS req_id FROM rec_log WHERE contains(req.reqId, 'fe')
"""

REC_LOG_ROWS_SQL = "SELECT * FROM rec_log"


def scene_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per scene and arrival day: usable requests, distinct users and returned items (flattened rows)."""
    rec = read_table(spark, root, "rec_log")
    kept = rec.where(rec_log_guard()).select(
        F.col("req.scene").alias("scene"), "dt", F.col("req.reqId").alias("req_id"),
        F.col("req.user.uid").alias("user_id"), F.size("rsp.value.data").alias("_lf_items"),
    )
    return kept.groupBy("scene", "dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("req_id").alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.sum("_lf_items").alias("items"),
    )


SCENE_DAILY_REACH_SQL = """
SELECT req.scene AS scene, dt, count(*)::BIGINT AS records, count(DISTINCT req.reqId)::BIGINT AS requests,
       count(DISTINCT req."user".uid)::BIGINT AS users, sum(len(rsp.value.data))::BIGINT AS items
FROM rec_log
WHERE rsp.value IS NOT NULL AND rsp.value.data IS NOT NULL AND rsp.value.meta IS NOT NULL
  AND req.rec IS NOT NULL AND req.rec.extra IS NOT NULL AND req.reqId IS NOT NULL
GROUP BY 1, 2
"""
