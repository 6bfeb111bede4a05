"""Jobs over daily placement counts (per site, ad slot and ad group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.arith import equality_flag
from logframe.operators.aggregates import group_mean
from logframe.operators.filters import drop_missing, filter_columns_differ
from logframe.operators.ordering import sort_with_position
from logframe.operators.windows import partition_count, top_n_complete_rows, top_n_per_group
from logframe.sources.files import scan_orc
from logframe.sources.tables import PLACEMENT_STATS_SCHEMA, read_table

# Ad groups kept per site and slot in the top-N reports.
TOP_N = 100


def placements(spark: SparkSession, root: str) -> DataFrame:
    """The placement-count table."""
    return read_table(spark, root, "placement_stats")


def renamed_placements(spark: SparkSession, root: str) -> DataFrame:
    """``adgroup_id`` as ``ad_group_id`` and ``rough_sort_cnt`` as ``rough_cnt``; values unchanged."""
    return placements(spark, root).withColumnsRenamed({"adgroup_id": "ad_group_id", "rough_sort_cnt": "rough_cnt"})


def counts_differ(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose rough-sort and callback counts are both present and differ."""
    return filter_columns_differ(placements(spark, root), "rough_sort_cnt", "callback_cnt")


def complete_placements(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no missing value in any column."""
    return drop_missing(placements(spark, root))


def counts_equal_flag(spark: SparkSession, root: str) -> DataFrame:
    """``same`` = 1 when the two counts are equal or both missing, else 0."""
    df = placements(spark, root)
    return df.select(
        "site_id", "slot_id", "adgroup_id", "rough_sort_cnt", "callback_cnt",
        equality_flag("rough_sort_cnt", "callback_cnt").alias("same"),
    )


def site_mean_rough(spark: SparkSession, root: str) -> DataFrame:
    """Mean rough-sort count per site."""
    return group_mean(placements(spark, root), "site_id", "rough_sort_cnt", "mean_rough")


def site_slot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every row with the number of rows of its site and ad slot."""
    return partition_count(placements(spark, root), ["site_id", "slot_id"], "site_slot_count")


def top_rough(spark: SparkSession, root: str) -> DataFrame:
    """Per site and slot, rows ranked in the top 100 by rough-sort count (then ad group), ties kept."""
    order = [F.col("rough_sort_cnt").desc_nulls_last(), F.col("adgroup_id").desc_nulls_last()]
    return top_n_per_group(placements(spark, root), ["site_id", "slot_id"], order, TOP_N)


def top_rough_daily(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`top_rough`, separately for each day."""
    order = [F.col("rough_sort_cnt").desc_nulls_last(), F.col("adgroup_id").desc_nulls_last()]
    return top_n_per_group(placements(spark, root), ["dt", "site_id", "slot_id"], order, TOP_N)


def top_callback(spark: SparkSession, root: str) -> DataFrame:
    """Per site and slot, the top 100 complete rows by callback count; incomplete rows dropped first."""
    order = [F.col("callback_cnt").desc(), F.col("adgroup_id").desc()]
    return top_n_complete_rows(placements(spark, root), ["site_id", "slot_id"], order, TOP_N)


def rough_sort_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per site and slot, the share of the ad groups with the most callbacks that the rough sort had in its top 100 too."""
    place = ["site_id", "slot_id", "adgroup_id"]
    rough = top_rough(spark, root).select(*place).distinct().withColumn("in_rough", F.lit(True))
    callback = top_callback(spark, root).select(*place).distinct()
    return (
        callback.join(rough, place, "left")
        .groupBy("site_id", "slot_id")
        .agg(F.count(F.lit(1)).alias("callback_groups"), F.count("in_rough").alias("found"))
        .withColumn("recall", F.col("found") / F.col("callback_groups"))
    )


def sorted_counts(spark: SparkSession, root: str) -> DataFrame:
    """All rows by rough-sort then callback count, descending, NULLs last, with their position."""
    df = placements(spark, root).select("rough_sort_cnt", "callback_cnt")
    order = [F.col("rough_sort_cnt").desc_nulls_last(), F.col("callback_cnt").desc_nulls_last()]
    return sort_with_position(df, order, "position").select("position", "rough_sort_cnt", "callback_cnt")


def read_placements_orc(spark: SparkSession, path) -> DataFrame:
    """Placement counts stored as ORC, read with their fixed schema."""
    return scan_orc(spark, path, PLACEMENT_STATS_SCHEMA)


# Reference SQL (DuckDB).
ALL_PLACEMENTS_SQL = "SELECT * FROM placement_stats"
RENAMED_PLACEMENTS_SQL = """
SELECT site_id, slot_id, adgroup_id AS ad_group_id, rough_sort_cnt AS rough_cnt, callback_cnt, dt FROM placement_stats
"""
COUNTS_DIFFER_SQL = "SELECT * FROM placement_stats WHERE rough_sort_cnt <> callback_cnt"
COMPLETE_PLACEMENTS_SQL = "SELECT * FROM placement_stats WHERE COLUMNS(*) IS NOT NULL"
COUNTS_EQUAL_FLAG_SQL = """
SELECT site_id, slot_id, adgroup_id, rough_sort_cnt, callback_cnt,
       (rough_sort_cnt IS NOT DISTINCT FROM callback_cnt)::INT AS same
FROM placement_stats
"""
SITE_MEAN_ROUGH_SQL = "SELECT site_id, avg(rough_sort_cnt) AS mean_rough FROM placement_stats GROUP BY 1"
SITE_SLOT_COUNTS_SQL = """
SELECT *, (count(*) OVER (PARTITION BY site_id, slot_id))::BIGINT AS site_slot_count FROM placement_stats
"""
TOP_ROUGH_SQL = """
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY site_id, slot_id
                          ORDER BY rough_sort_cnt DESC NULLS LAST, adgroup_id DESC NULLS LAST))::INT AS rank
  FROM placement_stats) WHERE rank <= 100
"""
TOP_ROUGH_DAILY_SQL = """
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY dt, site_id, slot_id
                          ORDER BY rough_sort_cnt DESC NULLS LAST, adgroup_id DESC NULLS LAST))::INT AS rank
  FROM placement_stats) WHERE rank <= 100
"""
TOP_CALLBACK_SQL = """
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY site_id, slot_id ORDER BY callback_cnt DESC, adgroup_id DESC))::INT AS rank
  FROM placement_stats WHERE COLUMNS(*) IS NOT NULL) WHERE rank <= 100
"""
ROUGH_SORT_RECALL_SQL = f"""
SELECT site_id, slot_id, count(*)::BIGINT AS callback_groups, count(found)::BIGINT AS found, count(found) / count(*) AS recall
FROM (SELECT DISTINCT site_id, slot_id, adgroup_id FROM ({TOP_CALLBACK_SQL}))
LEFT JOIN (SELECT DISTINCT site_id, slot_id, adgroup_id, true AS found FROM ({TOP_ROUGH_SQL})) USING (site_id, slot_id, adgroup_id)
GROUP BY 1, 2
"""
SORTED_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY rough_sort_cnt DESC NULLS LAST, callback_cnt DESC NULLS LAST))::BIGINT AS position,
       rough_sort_cnt, callback_cnt
FROM placement_stats
"""
