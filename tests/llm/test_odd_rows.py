"""Every corpus operator on empty tables, and on rows with NULLs, repeats, long texts and clashing column names."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logframe.llm import (
    chat, decontamination, jobs, licences, mixing, near_duplicates, neighbours, quality, repeated_passages, sharding, toxicity,
)

LABELS = "doc_id bigint, quality int, toxic int"


def _labels(spark, rows=()):
    return spark.createDataFrame([*rows], LABELS)


OPERATORS = {
    "near_duplicates": lambda s, d: near_duplicates.near_duplicates(d),
    "repeated_passages": lambda s, d: repeated_passages.remove_repeated_passages(d),
    "licences": lambda s, d: licences.scan_licences(d),
    "mixing": lambda s, d: mixing.mix_sources(d),
    "sharding": lambda s, d: sharding.assign_shards(d),
    "quality": lambda s, d: quality.classify_quality(d, _labels(s, [(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1)])),
    "toxicity": lambda s, d: toxicity.classify_toxicity(d, _labels(s, [(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1)])),
}


@pytest.fixture(scope="module")
def odd(spark):
    # Texts made up for the test.
    rows = [
        (1, "one two three four five six", None, None, None), (1, "one two three four five six", None, None, None),
        (2, None, None, "a", 0), (3, "", "en", "a", 0), (4, " \t\n", "en", "b", 3), (None, "no id at all", "en", "b", 1),
        (None, None, None, None, None), (5, "long word " * 30_000, "en", "a", 300_000), (6, "é ß 漢字 🙂", "de", "", 9),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    clashing = ("row", "size", "target", "key", "score", "shard", "spans", "text_id", "component", "Name")
    return df.withColumns({name: F.lit("x") for name in clashing})


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, odd, name):
    assert OPERATORS[name](spark, odd).count() == 9


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, odd, name):
    assert OPERATORS[name](spark, odd.where("false")).count() == 0


def test_benchmark_and_odd_documents(spark, odd):
    items = spark.createDataFrame(
        [(1, "one two three four five six"), (1, "one two three four five six"), (2, None), (3, ""), (None, "no id at all")],
        "item_id bigint, text string",
    )
    found = decontamination.benchmark_matches(odd, items).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 1, 1.0)]
    assert decontamination.benchmark_matches(odd, items.where("false")).count() == 0
    assert decontamination.benchmark_matches(odd.where("false"), items).count() == 0


def test_documents_without_an_id_are_spread_over_shards(spark, scratch):
    rows = spark.range(200).select(F.lit(None).cast("bigint").alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    assert jobs.document_shards(spark, scratch).select("shard").distinct().count() > 30


def test_chat_without_rows(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(chat.chat_examples(empty)).count() == 0


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (None, [1.0, 1.0]), (9, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id = 0"), partitions=2, probes=2).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 9, 1.0), (3, 2, 0.5)]
    none = vectors.where("vec_id in (3, 4)")
    assert neighbours.nearest_vectors(none, none).count() == 0


@pytest.mark.parametrize("clusters, most_probes", [(None, 16), (12, 4)])
def test_most_true_neighbours_are_found(spark, clusters, most_probes):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    if clusters:
        vectors = 0.2 * vectors + rng.standard_normal((clusters, 16))[rng.integers(clusters, size=3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(3000), "embedding": vectors.tolist(), "query_id": 0, "part": "x"}))
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = {(20 * q, v) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(true & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(true)
    weights = neighbours.learn_partitions(vectors[1000:])
    assert neighbours.probes_needed(weights, vectors[1000:], vectors[:1000]) <= most_probes
