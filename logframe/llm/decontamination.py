"""Benchmark items in training documents: word runs as seeds, local alignment as proof.

The runs of three words of an item are its seeds, so a copy is found by any three
neighbouring words that it has left. Only runs far more frequent in the corpus than the
rarest one near them in the item don't serve: common phrases would pair most documents
with most items. A fixed-size bit table of the seeds goes to all
tasks and picks the passages around possible seeds out of the documents, so only
those are joined with the items. A Smith-Waterman alignment of words then scores how
much of the item a passage repeats, with changed, missing and added words counted
against it. Passages that hold too few of an item's words to reach the least score
are not aligned, so runs that stand in many documents cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.llm.bit_tables import bit_table, in_table
from logframe.llm.frames import saved, texts
from logframe.llm.words import plain_words, run_hashes, word_hashes

SEED_WORDS = 3
# A seed serves if at most so many times as many documents hold it as the rarest seed up to NEAR places away.
COMMONER, NEAR = 20, 6
# Words kept on both sides of a seed at least; longer items double it until their longest alignment fits.
MARGIN = 64
# Word hashes of passages that a task collects before it hands them on.
HELD_WORDS = 1 << 20
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
# Share of the best possible alignment from which a document counts as contaminated.
LEAST_SCORE = 0.5
TABLE_BITS = 24


def _words(text: bytes) -> list[bytes]:
    """Plain words in lower case, accented letters too."""
    return plain_words(text.decode(errors="replace").lower().encode())


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two sequences of word hashes, as a share of the item's own score."""
    if not len(item) or not len(passage):
        return 0.0
    along = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        ends = np.maximum(row + GAP, 0)
        ends[1:] = np.maximum(ends[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Gaps along the passage: each cell may continue from any cell before it.
        row = np.maximum.accumulate(ends + along) - along
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


def margin(words: int, least_score: float) -> int:
    """Words on each side of a seed that hold every alignment through it with an item of ``words`` words.

    Added words cost ``GAP`` each, which limits how many an alignment can have.
    """
    longest = words * (1 + (1 - least_score) * MATCH / -GAP)
    wide = MARGIN
    while wide < longest:
        wide *= 2
    return wide


def _item_seeds(least_score: float):
    """Each seed of each item with its place and the margin that the item needs."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), texts(batch["text"])):
                hashes = word_hashes(_words(text))
                runs = run_hashes(hashes, SEED_WORDS).view(np.int64)
                same = [pa.array([x] * len(runs), pa.int64()) for x in (item, margin(len(hashes), least_score))]
                columns = [same[0], pa.array(np.arange(len(runs))), pa.array(runs), same[1]]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "at", "seed", "margin"])

    return seeds


def _passages(tables: dict[int, np.ndarray]):
    """The stretches of each document around possible seeds, as word hashes with the seeds and their places in them.

    ``tables`` has a bit table of the seeds for each margin. Stretches that overlap are one passage.
    """
    many = pa.list_(pa.int64())
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "passage": many, "seeds": many, "places": many}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in kinds]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], [*kinds])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.bitwise_or.reduce([*tables.values()])
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                hashes = word_hashes(_words(text))
                runs = run_hashes(hashes, SEED_WORDS)
                at = np.flatnonzero(in_table(table, runs))
                if not len(at):
                    continue
                seeds, wide = runs[at], np.zeros(len(at), np.int64)
                for words in sorted(tables):
                    wide[in_table(tables[words], seeds)] = words
                order = np.argsort(at - wide, kind="stable")
                starts, ends = np.maximum(at - wide, 0)[order], np.maximum.accumulate((at + SEED_WORDS + wide)[order])
                for group in np.split(np.arange(len(at)), np.flatnonzero(starts[1:] > ends[:-1]) + 1):
                    start, inside = int(starts[group[0]]), order[group]
                    # A copy, so that the hashes of the whole text can go.
                    passage = hashes[start : ends[group[-1]]].view(np.int64).copy()
                    rows.append((doc_id, start, passage, seeds[inside].view(np.int64), at[inside] - start))
                    held += len(passage)
                if held >= HELD_WORDS:
                    yield batch_of(rows)
                    rows, held = [], 0
            yield batch_of(rows)

    return cut


def _alignments(least_score: float):
    """The score of each pair of item and passage; 0 where the words in common cannot reach the least score."""

    def score(item: np.ndarray, passage: np.ndarray) -> float:
        return align(item, passage) if np.isin(item, passage).sum() >= least_score * len(item) else 0.0

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(i.values.to_numpy(), p.values.to_numpy()) for i, p in zip(batch["item"], batch["passage"])]
            columns = [batch["doc_id"], batch["item_id"], batch["start"], pa.array(found, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "score"])

    return scores


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(_words(text)).view(np.int64) for text in texts(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(words, pa.list_(pa.int64()))], ["item_id", "item"])


def serving_seeds(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """``item_id, seed, margin`` of the seeds that are not far more frequent in ``passages`` than those near them.

    Rare is meant within an item, so the seeds of an item that many documents copy serve
    too. Every stretch of an item keeps its rarest seed.
    """
    found = passages.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    documents = found.groupBy("seed").agg(F.count(F.lit(1)).alias("documents"))
    near = Window.partitionBy("item_id").orderBy("at").rangeBetween(-NEAR, NEAR)
    seeds = seeds.join(documents, "seed").withColumn("rarest", F.min("documents").over(near))
    return seeds.where(F.col("documents") <= COMMONER * F.col("rarest")).select("item_id", "seed", "margin").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id, item_id, score, start``: every benchmark item that a document repeats, whole or edited.

    ``score`` is 1 for an exact copy and ``start`` the word at which the passage
    compared begins. Clean documents give no row. Items of fewer than three words, NULL and empty
    texts and rows with a NULL id match nothing. Repeated rows count once. Other
    columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()

    seeds = saved(items.mapInArrow(_item_seeds(least_score), "item_id bigint, at bigint, seed bigint, margin bigint"))
    # Margins double, so there are few of them.
    margins = {MARGIN} | {row.margin for row in seeds.select("margin").distinct().collect()}
    tables = {m: bit_table(seeds.where(F.col("margin") == m).select(F.col("seed").alias("value")), TABLE_BITS) for m in margins}
    shape = "doc_id bigint, start bigint, passage array<bigint>, seeds array<bigint>, places array<bigint>"
    passages = saved(docs.mapInArrow(_passages(tables), shape))
    # An item is compared with the part of a passage that its own seeds reach.
    pairs = (
        passages.select("doc_id", "start", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place"))
        .join(serving_seeds(seeds, passages), "seed")
        .groupBy("doc_id", "start", "item_id")
        .agg(
            F.greatest(F.min(F.expr("place - margin")), F.lit(0)).cast("int").alias("first"),
            F.max(F.expr(f"place + margin + {SEED_WORDS}")).cast("int").alias("end"),
        )
    )
    described = items.mapInArrow(_item_words, "item_id bigint, item array<bigint>")
    return (
        pairs.join(passages.select("doc_id", "start", "passage").distinct(), ["doc_id", "start"])
        .withColumns({"passage": F.expr("slice(passage, first + 1, end - first)"), "start": F.expr("start + first")})
        .join(described, "item_id")
        .select("doc_id", "item_id", "start", "item", "passage")
        .mapInArrow(_alignments(least_score), "doc_id bigint, item_id bigint, start bigint, score double")
        .where(F.col("score") >= least_score)
        .groupBy("doc_id", "item_id")
        .agg(F.max("score").alias("score"), F.min("start").alias("start"))
    )
