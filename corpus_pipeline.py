"""From raw documents to a sharded training mix.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of ``documents``.

All stages take an empty table and give one. Extra columns pass through, whatever their
names. Rows without a ``doc_id`` are judged by their own text like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.llm.decontamination import benchmark_matches
from logframe.llm.mixing import mixed_documents
from logframe.llm.near_duplicates import near_duplicates
from logframe.llm.quality import classify_quality
from logframe.llm.sharding import assign_shards
from logframe.sources.tables import read_table
from logframe.sources.workspace import run_folder


def _key(docs: DataFrame) -> Column:
    """``doc_id``, or where it is NULL a number from 2 ** 62 on made of all columns, so rows with an id are kept first."""
    hashed = F.shiftrightunsigned(F.xxhash64(F.to_json(F.struct(*docs.columns))), 2) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("bigint"), hashed)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every row, with a key for an id."""
    return docs.select(_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("key")).distinct()
    # Each row travels as one column, so its own columns clash with nothing.
    rows = docs.select(_key(docs).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(keys, "key", "left_anti").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Repeated rows share their fate. A text without words gets the score that any text
    starts from. Without labels no document is rejected.
    """
    scored = classify_quality(_keyed(docs), read_table(spark, root, "labels"))
    return _without(docs, scored.where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from a similarity of 80 percent.

    The one with the smallest ``doc_id`` stays; rows that share that id all stay. Texts
    without words are no duplicates.
    """
    return _without(docs, near_duplicates(_keyed(docs), 80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item, whole or edited. Without items none is dropped."""
    return _without(docs, benchmark_matches(_keyed(docs), read_table(spark, root, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words.

    A NULL source is a source of its own. Texts without words are left out.
    """
    return mixed_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of every document as ``assigned_shard``, with underscores after it if that name is taken."""
    name, taken = "assigned_shard", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return assign_shards(docs).select("row.*", F.col("shard").alias(name))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
