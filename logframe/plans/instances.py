"""Training-instance jobs: labelled exposure rows keyed by (request, item) and the label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.operators.aggregates import distinct_keys, group_collect_list, group_concat_pairs
from logframe.operators.joins import join_anti, join_inner, join_multi_key, join_semi
from logframe.operators.windows import boolean_preference, latest_per_key, number_rows
from logframe.sources.files import replace_days
from logframe.sources.tables import read_table
from logframe.sources.workspace import run_folder

# Key of an instance: one request and one returned item.
INSTANCE_KEY = ["req_id", "item_id"]


def instances(spark: SparkSession, root: str) -> DataFrame:
    """The training-instance table."""
    return read_table(spark, root, "instances")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """The positive-label table."""
    return read_table(spark, root, "positive_labels")


def positive_instances_of(df: DataFrame, label_table: DataFrame, keys=INSTANCE_KEY, flag: str = "is_positive", time_col: str = "time") -> DataFrame:
    """Newest positive row per key, labelled 1, for keys present in ``label_table``.

    The positive filter comes first, so a newer negative row never hides an
    older positive one. Among positive rows only the time differs, so the
    newest row is a hash ``max`` per key, reduced map-side; the label keys
    are deduplicated map-side before the semi join, so neither a hot key nor
    repeated labels multiply work or rows.
    """
    positives = df.where(F.col(flag)).groupBy(*keys).agg(F.max(time_col).alias(time_col))
    confirmed = join_semi(positives, label_table, keys)
    return confirmed.withColumn(flag, F.lit(True)).withColumn("label", F.lit(1))


def positive_instances(spark: SparkSession, root: str) -> DataFrame:
    """Positive training instances confirmed by the label table."""
    out = positive_instances_of(instances(spark, root), labels(spark, root))
    return out.select("req_id", "item_id", "time", "is_positive", "label")


def instance_rows_without_day(spark: SparkSession, root: str) -> DataFrame:
    """Instance rows without the arrival-day column."""
    return instances(spark, root).drop("dt")


def instances_with_request_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every instance row paired with every label row of the same request."""
    lab = labels(spark, root).select("req_id", F.col("item_id").alias("label_item_id"), "label_time", "source")
    inst = instances(spark, root).select("req_id", "item_id", "time", "is_positive")
    return join_inner(inst, lab, "req_id")


def instances_with_key_labels(spark: SparkSession, root: str) -> DataFrame:
    """Instance rows paired with label rows of the same request and item."""
    lab = labels(spark, root).select("req_id", "item_id", "label_time", "source")
    inst = instances(spark, root).select("req_id", "item_id", "time", "is_positive")
    return join_multi_key(inst, lab, INSTANCE_KEY)


def unlabelled_instances(spark: SparkSession, root: str) -> DataFrame:
    """Instance rows whose key never appears in the labels."""
    return join_anti(instances(spark, root), labels(spark, root), INSTANCE_KEY)


def labelled_instances(spark: SparkSession, root: str) -> DataFrame:
    """Instance rows whose key appears in the labels, each once."""
    return join_semi(instances(spark, root), labels(spark, root), INSTANCE_KEY)


def request_items(spark: SparkSession, root: str) -> DataFrame:
    """Per request, its instance item ids (repeats kept), ascending."""
    return group_collect_list(instances(spark, root), "req_id", "item_id", "items")


def label_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (request, item) keys of the label table."""
    return distinct_keys(labels(spark, root), INSTANCE_KEY)


def label_source_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per request, each label's source and item id concatenated, ordered by item, time, source."""
    return group_concat_pairs(labels(spark, root), "req_id", "source", "item_id", ["item_id", "label_time", "source"], "mix")


def latest_instances(spark: SparkSession, root: str) -> DataFrame:
    """One newest row per key; ties on time prefer positive, then negative, then NULL, then the later day."""
    order = [F.col("time"), boolean_preference("is_positive"), F.col("dt")]
    return latest_per_key(instances(spark, root), INSTANCE_KEY, order)


def numbered_instances(spark: SparkSession, root: str) -> DataFrame:
    """Each request's rows numbered 1..n, newest first."""
    order = [F.col("time").desc(), F.col("item_id").asc(), F.col("is_positive").asc_nulls_first(), F.col("dt").asc()]
    return number_rows(instances(spark, root), "req_id", order, "rank")


def positive_instances_daily_merge(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Each key's newest positive time over all arrival days, with ``label = 1``.

    Every day keeps its own folder of positives, reduced to the newest time per key.
    A run replaces the folders of the days in its input in one job, and the merged
    table is the largest time per key over all folders. A corrected day therefore
    shows whenever it is rerun, a plain rerun changes nothing, and no day rewrites
    what other days have brought. The day list is one small row per day.
    """
    state_root = state_root or run_folder(spark, "positive_instance_days")
    rows = instances(spark, root)
    days = [row.dt for row in rows.select("dt").distinct().orderBy("dt").collect()]
    positives = rows.where(F.col("is_positive")).groupBy("dt", *INSTANCE_KEY).agg(F.max("time").alias("time"))
    replace_days(positives, state_root, days, day_col="dt")
    schema = "req_id string, item_id bigint, time bigint, dt string"
    kept = spark.read.schema(schema).parquet(state_root) if days else spark.createDataFrame([], schema)
    return kept.groupBy(*INSTANCE_KEY).agg(F.max("time").alias("time")).withColumn("label", F.lit(1))


# Reference SQL (DuckDB).
POSITIVE_INSTANCES_SQL = """
SELECT req_id, item_id, max(time) AS time, true AS is_positive, 1 AS label
FROM instances i
WHERE is_positive AND EXISTS (SELECT 1 FROM positive_labels l WHERE l.req_id = i.req_id AND l.item_id = i.item_id)
GROUP BY req_id, item_id
"""
INSTANCE_ROWS_WITHOUT_DAY_SQL = "SELECT req_id, item_id, time, is_positive FROM instances"
INSTANCES_WITH_REQUEST_LABELS_SQL = """
SELECT i.req_id, i.item_id, i.time, i.is_positive, l.item_id AS label_item_id, l.label_time, l.source
FROM instances i JOIN positive_labels l ON i.req_id = l.req_id
"""
INSTANCES_WITH_KEY_LABELS_SQL = """
SELECT i.req_id, i.item_id, i.time, i.is_positive, l.label_time, l.source
FROM instances i JOIN positive_labels l ON i.req_id = l.req_id AND i.item_id = l.item_id
"""
UNLABELLED_INSTANCES_SQL = "SELECT * FROM instances i ANTI JOIN positive_labels l USING (req_id, item_id)"
LABELLED_INSTANCES_SQL = "SELECT * FROM instances i SEMI JOIN positive_labels l USING (req_id, item_id)"
REQUEST_ITEMS_SQL = """
SELECT req_id, list_sort(list(item_id) FILTER (WHERE item_id IS NOT NULL)) AS items FROM instances GROUP BY 1
"""
LABEL_KEYS_SQL = "SELECT DISTINCT req_id, item_id FROM positive_labels"
LABEL_SOURCE_PAIRS_SQL = """
SELECT req_id,
       coalesce(string_agg(source || item_id::VARCHAR, '' ORDER BY item_id, label_time, source)
                FILTER (WHERE source IS NOT NULL AND item_id IS NOT NULL), '') AS mix
FROM positive_labels GROUP BY 1
"""
LATEST_INSTANCES_SQL = """
SELECT req_id, item_id, time, is_positive, dt FROM instances
QUALIFY row_number() OVER (PARTITION BY req_id, item_id
        ORDER BY time DESC, CASE WHEN is_positive THEN 2 WHEN NOT is_positive THEN 1 ELSE 0 END DESC, dt DESC) = 1
"""
NUMBERED_INSTANCES_SQL = """
SELECT *, (row_number() OVER (PARTITION BY req_id
        ORDER BY time DESC, item_id ASC, is_positive ASC NULLS FIRST, dt ASC))::INT AS rank
FROM instances
"""
POSITIVE_INSTANCES_DAILY_MERGE_SQL = """
SELECT req_id, item_id, max(time) AS time, 1 AS label FROM instances WHERE is_positive GROUP BY 1, 2
"""


def positive_instance_history(spark: SparkSession, root: str) -> DataFrame:
    """Per key with a positive row: first and last positive time, positive rows and days with one.

    Shows how a key's label accumulates across arrival days; one partial
    aggregate, so a hot key is reduced map-side.
    """
    positives = instances(spark, root).where(F.col("is_positive"))
    return positives.groupBy(*INSTANCE_KEY).agg(
        F.min("time").alias("first_positive_time"),
        F.max("time").alias("last_positive_time"),
        F.count(F.lit(1)).alias("positive_rows"),
        F.count_distinct("dt").alias("positive_days"),
    )


POSITIVE_INSTANCE_HISTORY_SQL = """
SELECT req_id, item_id, min(time) AS first_positive_time, max(time) AS last_positive_time,
       count(*)::BIGINT AS positive_rows, count(DISTINCT dt)::BIGINT AS positive_days
FROM instances WHERE is_positive GROUP BY 1, 2
"""
