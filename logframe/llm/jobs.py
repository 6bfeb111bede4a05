"""The corpus jobs: each reads its tables under a root folder and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.llm import decontamination, licences, mixing, near_duplicates, neighbours, quality, sharding, toxicity
from logframe.llm.byte_pairs import decoder, encoder
from logframe.llm.repeated_passages import remove_repeated_passages
from logframe.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages that stand in the corpus more than once."""
    return remove_repeated_passages(read_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    return licences.scan_licences(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that repeat a benchmark item, with the item and the alignment score."""
    return decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.classify_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, root, "documents")).select("row.doc_id", "slot", "shard")


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text decoded from them.

    ``tokenizer`` is a tokenizer file, by default the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = read_table(spark, root, "documents").select("doc_id", encoder(path)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(path)("ids"), 256).alias("decoded_sha256"),
    )
