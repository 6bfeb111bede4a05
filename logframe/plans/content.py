"""Jobs over daily content exposure counts (per content item and task)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.arith import quotient_remainder
from logframe.functions.text import strict_long
from logframe.operators.aggregates import global_sum
from logframe.operators.filters import filter_contains, filter_integer_strings, filter_isin
from logframe.operators.ordering import top_k
from logframe.operators.reshape import explode_array
from logframe.sources.tables import read_table

# Channel names of the page filter (sports, news, games, music, food).
CHANNEL_PAGES = ("体育", "新闻", "游戏", "音乐", "美食")
# Tasks of the task filter.
WATCHED_TASKS = (3666, 3888, 4999, 5893)


def exposures(spark: SparkSession, root: str) -> DataFrame:
    """The content-exposure table."""
    return read_table(spark, root, "content_exposure")


def channel_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose page name is exactly one of the listed channels."""
    return filter_isin(exposures(spark, root), "page_name", CHANNEL_PAGES)


def watched_task_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the listed tasks."""
    return filter_isin(exposures(spark, root), "task_id", WATCHED_TASKS)


def ids_containing(spark: SparkSession, root: str, needle: str = "191") -> DataFrame:
    """Rows whose content id text contains ``needle`` literally."""
    return filter_contains(exposures(spark, root), "contend_id", needle)


def integer_id_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose content id is plain integer text that survives a round trip through bigint."""
    return filter_integer_strings(exposures(spark, root), "contend_id")


def total_exposures(spark: SparkSession, root: str) -> DataFrame:
    """One row: total exposures of the whole table."""
    return global_sum(exposures(spark, root), "exposure_cnt", "sum_exposure")


def content_ids_as_long(spark: SparkSession, root: str) -> DataFrame:
    """Content id text as bigint; NULL (never truncated) when it is not a whole number in range."""
    df = exposures(spark, root)
    return df.select("contend_id", "task_id", "dt", strict_long("contend_id").alias("contend_id_long"))


def click_through_rates(spark: SparkSession, root: str) -> DataFrame:
    """``ctr = click_cnt / exposure_cnt``; NULL when clicks are missing or exposures are 0."""
    df = exposures(spark, root)
    ctr = F.when(F.col("exposure_cnt") != 0, F.col("click_cnt").cast("double") / F.col("exposure_cnt"))
    return df.select("contend_id", "task_id", "exposure_cnt", "click_cnt", "dt", ctr.alias("ctr"))


def with_status(spark: SparkSession, root: str) -> DataFrame:
    """Every row with a constant integer ``status = 0``."""
    return exposures(spark, root).withColumn("status", F.lit(0))


def page_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per page tag of each row."""
    return explode_array(exposures(spark, root), "page_tags", "tag", keep=["contend_id", "task_id", "dt"])


def rank_delta_halves(spark: SparkSession, root: str) -> DataFrame:
    """Rank change split into floor quotient and non-negative remainder by 2."""
    df = exposures(spark, root)
    qr = quotient_remainder("rank_delta", 2, "int")
    return df.select("contend_id", "rank_delta", qr.getField("res1").alias("res1"), qr.getField("res2").alias("res2"))


def most_exposed(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` rows with the most exposures (ties by task, content id, day)."""
    df = exposures(spark, root).select("contend_id", "task_id", "exposure_cnt", "dt")
    order = [
        F.col("exposure_cnt").desc(), F.col("task_id").asc(), F.col("contend_id").asc_nulls_last(), F.col("dt").asc()
    ]
    return top_k(df, order, k)


def exposure_table(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet table as it is."""
    return exposures(spark, root)


# Reference SQL (DuckDB).
ALL_EXPOSURES_SQL = "SELECT * FROM content_exposure"
CHANNEL_ROWS_SQL = "SELECT * FROM content_exposure WHERE page_name IN ('体育', '新闻', '游戏', '音乐', '美食')"
WATCHED_TASK_ROWS_SQL = "SELECT * FROM content_exposure WHERE task_id IN (3666, 3888, 4999, 5893)"
IDS_CONTAINING_SQL = "SELECT * FROM content_exposure WHERE contains(contend_id, '191')"
_STRICT_LONG_SQL = (
    "CASE WHEN regexp_matches(contend_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(contend_id) AS BIGINT) END"
)
INTEGER_ID_ROWS_SQL = f"""
SELECT * FROM content_exposure WHERE length(({_STRICT_LONG_SQL})::VARCHAR) = length(contend_id)
"""
TOTAL_EXPOSURES_SQL = "SELECT sum(exposure_cnt)::BIGINT AS sum_exposure FROM content_exposure"
CONTENT_IDS_AS_LONG_SQL = f"""
SELECT contend_id, task_id, dt, {_STRICT_LONG_SQL} AS contend_id_long FROM content_exposure
"""
CLICK_THROUGH_RATES_SQL = """
SELECT contend_id, task_id, exposure_cnt, click_cnt, dt,
       CASE WHEN exposure_cnt <> 0 THEN click_cnt::DOUBLE / exposure_cnt END AS ctr
FROM content_exposure
"""
WITH_STATUS_SQL = "SELECT *, 0::INT AS status FROM content_exposure"
PAGE_TAG_ROWS_SQL = """
SELECT contend_id, task_id, dt, unnest(page_tags) AS tag FROM content_exposure
"""
RANK_DELTA_HALVES_SQL = """
SELECT contend_id, rank_delta, floor(rank_delta / 2)::INT AS res1,
       (rank_delta - 2 * floor(rank_delta / 2))::INT AS res2
FROM content_exposure
"""
MOST_EXPOSED_SQL = """
SELECT contend_id, task_id, exposure_cnt, dt FROM content_exposure
ORDER BY exposure_cnt DESC, task_id ASC, contend_id ASC NULLS LAST, dt ASC LIMIT 50
"""
