"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming join.

Documents are compared by their sets of distinct 5-word shingles and are linked
when the sets' Jaccard similarity reaches a threshold. The work is done in steps
that never list the pairs of a group of copies:

1. Each text becomes a signature of 128 symbols, the low 16 bits of its smallest
   shingle hash under 128 hash functions. Documents with the same set form one
   class, and only the class's smallest id takes part from here on.
2. The first symbols are split into ``n`` chunks of 4. By the pigeonhole principle,
   signatures that differ in fewer than ``2 * n`` of them agree in some chunk but for
   one symbol at most. Each chunk is therefore indexed four times, each time leaving
   out one symbol, which lists the allowed errors. ``n`` is chosen so that this
   covers all but 5 in a million pairs at the similarity asked for. Most of the few
   beyond agree in some chunk all the same: of pairs at 80 percent, the index misses
   about one in a billion.
3. The pairs of entries with few classes are listed and confirmed on the full
   shingle sets by joins.
4. Entries with many classes are dealt out in blocks and confirmed in the tasks
   that hold them, the nearest pairs first; pairs that are connected by then are
   passed over, so a group yields fewer links than members. First each block is
   compared with itself and with the entry's smallest id, which connects most of a
   group of copies at a cost in proportion to its size. Then blocks are compared
   with each other, but for those of the entry's largest component, whose members
   need no more links among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.llm.components import connected_components
from logframe.llm.frames import saved, texts, whole_groups
from logframe.llm.words import mix, shingle_set

SYMBOLS = 128
CHUNK = 4
# Lowest similarity in percent: below it the index would need many more entries a document.
LEAST_SIMILARITY = 80
# Chance that a pair at the threshold is further apart than the distance up to which signatures are compared in full.
TOO_FAR = 2e-7
# The same for the distance up to which the index is sure to find a pair.
UNSURE = 5e-6
# Classes of an entry up to which its pairs are listed, and those in a block of a larger one.
FEW, BLOCK = 32, 1000

_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def largest_distance(symbols: int, similarity_pct: int, chance: float = TOO_FAR) -> int:
    """The number of differing symbols that two sets of this similarity exceed with this ``chance`` at most."""
    differ = 1 - similarity_pct / 100
    beyond, distance = 1.0, -1
    while beyond > chance:
        distance += 1
        beyond -= comb(symbols, distance) * differ**distance * (1 - differ) ** (symbols - distance)
    return distance


def indexed_symbols(similarity_pct: int) -> int:
    """The fewest symbols whose chunks find every pair up to the distance that few pairs of this similarity exceed."""
    sizes = range(CHUNK, SYMBOLS + 1, CHUNK)
    return next(n for n in sizes if largest_distance(n, similarity_pct, UNSURE) < 2 * n // CHUNK)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash symbols of a non-empty set of shingle hashes."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        for i, factor in enumerate(_FACTORS):
            lowest[i] = min(lowest[i], (part * factor).min())
    return (mix(lowest) & np.uint64(0xFFFF)).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in texts(batch["text"]):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "symbols"],
        )


def _index_entries(indexed: int):
    """One row per class and index entry; an entry names its chunk, the symbol left out and the other three."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = _matrix(batch["symbols"].to_pylist())[:, :indexed].astype(np.int64)
            for start in range(0, indexed, CHUNK):
                for out in range(CHUNK):
                    entry = np.full(len(symbols), start + out, np.int64)
                    for i in range(CHUNK):
                        if i != out:
                            entry = (entry << 16) | symbols[:, start + i]
                    yield pa.RecordBatch.from_arrays([pa.array(entry), batch["doc_id"]], ["entry", "doc_id"])

    return emit


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, SYMBOLS)


def _candidates(frame: pd.DataFrame, similarity_pct: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``frame`` close enough by size and signature, group by group, nearest first.

    Rows stand by entry and pair of blocks. A pair that shares several entries is
    listed under the first of them only, and one that is connected already under none.
    """
    symbols, sizes, joined = _matrix(frame["symbols"]), frame["n_shingles"].to_numpy(), frame["component"].to_numpy()
    indexed = indexed_symbols(similarity_pct)
    indexed_distance, full_distance = (largest_distance(n, similarity_pct) for n in (indexed, SYMBOLS))
    blocks, key = frame["block"].to_numpy(), frame[["entry", "low", "high"]].to_numpy()

    def near(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        across = ((key[left, 1] == key[left, 2]) | (blocks[left] != blocks[right])) & (joined[left] != joined[right])
        small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        keep = across & (100 * small >= similarity_pct * large)
        left, right = left[keep], right[keep]
        found = [(left[:0], left[:0], left[:0])]
        for start in range(0, len(left), 50_000):
            a, b = left[start : start + 50_000], right[start : start + 50_000]
            differ = (symbols[a, :indexed] != symbols[b, :indexed]).reshape(-1, indexed // CHUNK, CHUNK)
            errors = differ.sum(axis=2)
            chunk = (errors <= 1).argmax(axis=1)
            out = differ[np.arange(len(a)), chunk].argmax(axis=1)
            keep = (key[a, 0] >> 48 == chunk * CHUNK + out) & (errors.sum(axis=1) <= indexed_distance)
            a, b = a[keep], b[keep]
            distance = (symbols[a] != symbols[b]).sum(axis=1)
            keep = distance <= full_distance
            found.append((a[keep], b[keep], distance[keep]))
        left, right, distance = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(distance, kind="stable")
        return left[order], right[order]

    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
    members = np.diff(np.r_[starts, len(frame)])
    yield near(starts[members == 2], starts[members == 2] + 1)
    for start, size in zip(starts[members > 2], members[members > 2]):
        left, right = np.triu_indices(size, 1)
        yield near(left + start, right + start)


def _listed_pairs(similarity_pct: int):
    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["entry", "low", "high"]):
            ids = frame["doc_id"].to_numpy()
            for left, right in _candidates(frame, similarity_pct):
                yield pd.DataFrame({"a": ids[left], "b": ids[right]})

    return pairs


def _confirmed_links(similarity_pct: int):
    """Links within large groups: pairs are confirmed here, and those that add no connection are passed over."""

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["entry", "low", "high"]):
            ids, sets = frame["doc_id"].to_numpy(), frame["shingles"].to_numpy()
            for left, right in _candidates(frame, similarity_pct):
                root: dict[int, int] = {}

                def find(x: int) -> int:
                    while (up := root.get(x, x)) != x:
                        root[x] = x = root.get(up, up)
                    return x

                found = []
                for a, b in zip(left.tolist(), right.tolist()):
                    one, two = find(a), find(b)
                    if one != two:
                        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                        if 100 * shared >= similarity_pct * (len(sets[a]) + len(sets[b]) - shared):
                            root[one] = two
                            found.append((ids[a], ids[b]))
                yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return links


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text).view(np.int64) for text in texts(batch["text"])]
        for i, one in enumerate(sets):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(i, 1), pa.array([one], pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
        .where(F.expr(f"100 * shared >= {similarity_pct} * (total - shared)"))
        .select("a", "b")
    )


def _blocks(rows: str) -> str:
    return f"cast(ceil({rows} / {BLOCK}) as int)"


def _within_blocks(many: DataFrame) -> DataFrame:
    """Each member of an entry in its own block; the entry's smallest id is in all of them."""
    return (
        many.withColumn("blocks", F.expr(_blocks("members")))
        .withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
        .withColumn("low", F.explode(F.expr("if(doc_id = smallest, sequence(0, blocks - 1), array(block))")))
        .withColumn("high", F.col("low"))
    )


def _across_blocks(many: DataFrame, stars: DataFrame) -> DataFrame:
    """The members of entries with several blocks under every pair of blocks that may hold a new link.

    An entry's largest component has blocks of its own, which are not paired with
    each other. An entry that is one component has no pair left.
    """
    several = many.where(F.col("members") > BLOCK).drop("component").join(stars.toDF("doc_id", "component"), "doc_id", "left")
    several = several.withColumn("component", F.coalesce("component", "doc_id"))
    largest = several.groupBy("entry", "component").agg(F.count("*").alias("size"))
    largest = largest.groupBy("entry").agg(F.max(F.struct("size", "component")).alias("largest"))
    return (
        several.join(largest, "entry")
        .where("members > largest.size")
        .withColumn("in_largest", F.col("component") == F.col("largest.component"))
        .withColumn("ours", F.expr(_blocks("largest.size")))
        .withColumn("others", F.expr(_blocks("(members - largest.size)")))
        .withColumn("block", F.expr("cast(if(in_largest, pmod(xxhash64(doc_id), ours), ours + pmod(xxhash64(doc_id), others)) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(if(in_largest, ours, 0), ours + others - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )


def _stars(components: DataFrame) -> DataFrame:
    """Links from each node to its component's smallest node."""
    return components.select(F.col("node").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame, similarity_pct: int = 85) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    ``similarity_pct`` is the Jaccard similarity in percent from which two
    documents are linked, 80 or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to and ``kept``
    marks that document. Empty and NULL texts have no shingles and no links. Rows
    with a NULL ``doc_id`` are returned with a NULL component and are kept. Rows
    that repeat an id are one document and share its result. Other columns are
    not used.
    """
    if similarity_pct < LEAST_SIMILARITY:
        raise ValueError(f"the index finds pairs from a similarity of {LEAST_SIMILARITY} percent")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(docs.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, set_key binary, symbols binary"))
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = saved(
        usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "symbols")).alias("first"))
        .select("set_key", "first.*")
    )
    entries = classes.mapInArrow(_index_entries(indexed_symbols(similarity_pct)), "entry bigint, doc_id bigint")
    shared = entries.groupBy("entry").agg(F.count("*").alias("members"), F.min("doc_id").alias("smallest")).where("members > 1")
    members = saved(entries.join(shared, "entry"))
    # Rows that repeat an id count as one document, so one of their sets is enough.
    wanted = members.select("doc_id").distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>")
    sets = saved(sets.dropDuplicates(["doc_id"]))

    described = members.join(classes.select("doc_id", "n_shingles", "symbols"), "doc_id")
    described = described.withColumn("component", F.col("doc_id"))

    def by_group(rows: DataFrame, *more: str) -> DataFrame:
        groups = ["entry", "low", "high"]
        rows = rows.select(*groups, "block", "doc_id", "n_shingles", "symbols", "component", *more)
        return rows.repartition(*groups).sortWithinPartitions(*groups, "doc_id")

    def confirmed_in_tasks(rows: DataFrame) -> DataFrame:
        rows = by_group(rows.join(sets, "doc_id"), "shingles")
        return rows.mapInPandas(_confirmed_links(similarity_pct), "a bigint, b bigint")

    few = described.where(F.col("members") <= FEW).withColumns({c: F.lit(0) for c in ("low", "high", "block")})
    pairs = by_group(few).mapInPandas(_listed_pairs(similarity_pct), "a bigint, b bigint")
    many = described.where(F.col("members") > FEW)
    stars = saved(_stars(connected_components(confirmed_in_tasks(_within_blocks(many)))))
    links = _confirmed(pairs, sets, similarity_pct).union(stars).union(confirmed_in_tasks(_across_blocks(many, stars)))
    component = connected_components(links).toDF("class_id", "component")

    classes = classes.select("set_key", F.col("doc_id").alias("class_id")).join(component, "class_id", "left")
    found = F.coalesce("component", "class_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), found).alias("component_id"),
            F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"),
        )
    )
