"""Nearest vectors by inner product through learned partitions.

The neighbour graph of a bounded sample of vectors is cut into parts of equal size
that separate few neighbours (repeated balanced bisection by the graph's slowest
varying vector). A small classifier learns which part a vector's neighbours lie
in. It puts every vector into its most probable partition and sends a query to
several. There the candidates are ranked by exact inner products, so only the
choice of partitions is approximate.

How many partitions a query needs depends on the vectors: clustered ones have their
neighbours in a few, random ones in most. A part of the sample that the classifier
has not seen tells how many reach the recall asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.llm.frames import saved

# Vectors that the partitions are learnt from at most, and the share of true neighbours that searches should find.
SAMPLE, RECALL = 4096, 0.95
# Partitions: a power of two between these, the more the more vectors there are, about so many in each.
FEWEST, MOST, PER_PARTITION = 16, 64, 50_000
GRAPH_NEIGHBOURS = 20
# Most candidates and queries that one task compares at once.
CANDIDATES, QUERIES = 50_000, 5_000


def _halves(graph: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """True for the half of the nodes at the upper end of the graph's slowest varying vector."""
    degree = np.sqrt(graph.sum(axis=1) + 1e-9)
    steps = graph / degree[:, None] / degree[None, :]
    still = degree / np.linalg.norm(degree)
    vector = rng.standard_normal(len(graph)).astype(graph.dtype)
    for _ in range(60):
        vector = steps @ vector + vector
        vector -= still * (still @ vector)
        vector /= np.linalg.norm(vector) + 1e-30
    half = np.zeros(len(graph), bool)
    half[np.argsort(vector / degree, kind="stable")[len(graph) // 2 :]] = True
    return half


def learn_partitions(sample: np.ndarray, partitions: int = FEWEST) -> np.ndarray:
    """Weights (dimensions + 1, partitions) of a linear classifier of vectors into partitions."""
    rng = np.random.default_rng(0)
    near = (sample @ sample.T).astype(np.float32)
    np.fill_diagonal(near, -np.inf)
    k = min(GRAPH_NEIGHBOURS, len(sample) - 1)
    graph = np.zeros_like(near)
    if k > 0:
        rows = np.arange(len(sample))[:, None]
        graph[rows, np.argpartition(-near, k - 1, axis=1)[:, :k]] = 1
    del near
    links = graph
    graph = np.maximum(graph, graph.T)
    part = np.zeros(len(sample), np.int64)
    for _ in range(int(np.log2(partitions))):
        split = np.zeros(len(sample), np.int64)
        for p in np.unique(part):
            at = np.flatnonzero(part == p)
            if len(at) > 1:
                split[at] = _halves(graph[np.ix_(at, at)], rng)
        part = 2 * part + split
    # A vector belongs where its neighbours are, in proportion, and to its own part.
    own = np.eye(partitions, dtype=np.float32)[part]
    goal = (links @ own + own) / (links.sum(axis=1, keepdims=True) + 1)
    inputs = np.c_[sample, np.ones(len(sample))]
    weights, speed = np.zeros((inputs.shape[1], partitions)), np.zeros((inputs.shape[1], partitions))
    for _ in range(300):
        speed = 0.9 * speed + inputs.T @ (goal - _shares(inputs @ weights)) / len(sample)
        weights += 2.0 * speed
    return weights


def probes_needed(weights: np.ndarray, sample: np.ndarray, unseen: np.ndarray, recall: float = RECALL) -> int:
    """How many partitions hold the share ``recall`` of the neighbours that ``unseen`` vectors have in ``sample``."""
    k = min(GRAPH_NEIGHBOURS, len(sample))
    near = np.argpartition(-(unseen @ sample.T), k - 1, axis=1)[:, :k]
    part = (np.c_[sample, np.ones(len(sample))] @ weights).argmax(axis=1)
    order = np.argsort(-(np.c_[unseen, np.ones(len(unseen))] @ weights), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    found = np.bincount(np.take_along_axis(place, part[near], axis=1).ravel(), minlength=weights.shape[1])
    return int(np.searchsorted(np.cumsum(found), recall * found.sum())) + 1


def _shares(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _probable(weights: np.ndarray, scale: float, column: str):
    """Adds ``column``: the partitions of each vector, most probable first."""

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                inputs = np.c_[_matrix(frame["vector"]) / scale, np.ones(len(frame))]
                frame[column] = list(np.argsort(-(inputs @ weights), axis=1, kind="stable").astype(np.int32))
                yield frame

    return route


def _rank(k: int):
    def rank(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id", kind="stable")
            ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"])
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                wanted = _matrix(part["vector"])
                scores = wanted @ vectors.T
                scores[part["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                last = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for query, vector, row, bar in zip(part["query_id"], wanted, scores, last):
                    # Matrix products may differ in the last digits for equal vectors, so the best are computed anew.
                    near = np.flatnonzero((row >= bar - 1e-9 * (1 + abs(bar))) & (row > -np.inf))
                    exact = (vectors[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return rank


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample: int = SAMPLE,
    partitions: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest inner product found for each query.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own id.
    Ties go to the smaller id. All vectors have the length of most of them; others,
    and those that are NULL, zero or hold NULL or non-finite numbers, take no part,
    nor do rows with a NULL id. Rows that repeat an id with the same vector count
    once. Fewer than ``k`` rows are returned if fewer candidates are in reach.
    Other columns are not used. Of equal vectors only the first ``k + 1`` ids can
    be among the nearest, so the rest of them are left out before the search.

    ``sample`` bounds the vectors learnt from. The number of ``partitions`` follows
    from that of the vectors and the number searched, ``probes``, from the sample,
    unless they are given.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        return df.where(f"vec_id is not null and size(vector) > 0 and {finite} and exists(vector, x -> x <> 0)").distinct()

    candidates, queries = usable(vectors), usable(queries)
    most = candidates.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if most is None:
        return candidates.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    candidates, queries = (df.where(F.size("vector") == most["n"]) for df in (candidates, queries))
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = candidates.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    candidates = saved(candidates.select("vec_id", "vector", "copy"))

    rows = candidates.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    learnt = np.array([row.vector for row in rows])
    scale = float(np.sqrt((learnt**2).sum(axis=1).mean()))
    learnt /= scale
    if partitions is None:
        partitions = FEWEST
        while partitions < MOST and partitions * PER_PARTITION < most["count"]:
            partitions *= 2
    # A quarter is not learnt from, unless the sample is so small that every partition is searched.
    unseen = len(learnt) // 4
    weights = learn_partitions(learnt[unseen:], partitions)
    if probes is None:
        few = unseen < GRAPH_NEIGHBOURS
        probes = partitions if few else probes_needed(weights, learnt[unseen:], learnt[:unseen])

    shape = "vec_id bigint, vector array<double>"
    placed = candidates.select("vec_id", "vector").mapInPandas(_probable(weights, scale, "at"), f"{shape}, at array<int>")
    placed = saved(placed.select("vec_id", "vector", F.element_at("at", 1).alias("part")))
    asked = queries.mapInPandas(_probable(weights, scale, "at"), f"{shape}, at array<int>")
    asked = saved(
        asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode(F.slice("at", 1, probes)).alias("part"))
    )

    def blocks(rows: DataFrame, most_rows: int) -> dict[int, int]:
        return {part: -(-count // most_rows) for part, count in rows.groupBy("part").count().collect()}

    def block_of(id_column: str, counts: dict[int, int]) -> F.Column:
        return F.pmod(F.xxhash64(id_column), _per_part(counts)).cast("int")

    # A partition with many rows is compared in blocks: each candidate block meets each query block.
    held, sought = blocks(placed, CANDIDATES), blocks(asked, QUERIES)

    def every(counts: dict[int, int]) -> F.Column:
        return F.explode(F.sequence(F.lit(0), _per_part(counts) - 1))

    placed = placed.withColumn("held", block_of("vec_id", held)).withColumn("sought", every(sought))
    asked = asked.withColumn("sought", block_of("query_id", sought)).withColumn("held", every(held))
    found = (
        asked.groupBy("part", "held", "sought")
        .cogroup(placed.groupBy("part", "held", "sought"))
        .applyInPandas(_rank(k), "query_id bigint, vec_id bigint, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _per_part(counts: dict[int, int]) -> F.Column:
    """The number of blocks of the row's partition, 1 for a partition not in ``counts``."""
    table = F.create_map(*(F.lit(x) for pair in (counts or {-1: 1}).items() for x in pair))
    return F.coalesce(table[F.col("part")], F.lit(1))
