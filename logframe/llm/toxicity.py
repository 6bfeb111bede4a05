"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

The terms of a document are its words and their beginnings. A term weighs more the
rarer it is in the corpus and the more its presence tells toxic from clean examples;
no term of an example is left out. The labelled examples stand in an inverted index.
Rare terms have lists of their examples. A term of many examples has a dense row and,
for each block of examples, its largest weight there. A search adds up the rare terms
first, then reads the dense rows only in blocks that can still reach the nearest
examples, so the result is exact. The nearest examples vote by their cosine and are
returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.llm.frames import saved, texts
from logframe.llm.labelled import held_out, training_rows
from logframe.llm.words import plain_words, word_hashes

FOLDS, TEST_FOLD = 3, 1
# Labelled examples in the index at most.
EXAMPLES = 4000
# A word's first characters count as a term of their own.
BEGINNING = 5
NEIGHBOURS = 10
# Weight of the vote for the share of toxic ones among all examples.
PRIOR_VOTE = 0.05
THRESHOLD = 0.7
# Weight of a term that tells nothing, against 1 for one that surely does.
NEUTRAL = 0.05
BLOCK = 64
# Terms in more than this share of the examples have dense rows.
COMMON = 1 / 5


class _Beginnings(dict):
    """The hash of a word's beginning, 0 for a word that has none."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        text = word.decode(errors="replace")
        value = self[word] = xxhash.xxh3_64_intdigest(text[:BEGINNING] + "*") if len(text) >= BEGINNING else 0
        return value


_beginning_of = _Beginnings().__getitem__


def term_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of a text's terms, and how often each occurs."""
    words = Counter(plain_words(text))
    found = list(words)
    terms = np.concatenate([word_hashes(found), np.fromiter(map(_beginning_of, found), np.uint64, len(found))])
    counts = np.tile(np.fromiter(words.values(), np.float64, len(found)), 2)
    terms, at = np.unique(terms, return_inverse=True)
    counts = np.bincount(at, counts, len(terms))
    return (terms[1:], counts[1:]) if len(terms) and terms[0] == 0 else (terms, counts)


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms stand in the vocabulary, and which of them do."""
    at = np.searchsorted(vocabulary, terms)
    known = at < len(vocabulary)
    known[known] = vocabulary[at[known]] == terms[known]
    return at[known], known


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[part.tobytes() for part in term_counts(text)] for text in texts(batch["text"])]
        columns = [batch["doc_id"], batch["label"], *(pa.array([row[i] for row in found], pa.binary()) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "terms", "counts"])


def _known_terms(vocabulary: np.ndarray) -> Callable:
    """Each document with the terms that some example has: their places in the vocabulary and their counts, as bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = [], []
            for text in texts(batch["text"]):
                terms, times = term_counts(text)
                at, known = _places(vocabulary, terms)
                places.append(at.astype(np.int32).tobytes())
                counts.append(times[known].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(places, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "places", "counts"])

    return find


def _documents_with(size: int) -> Callable:
    """Number of documents of a partition that hold each of ``size`` terms; term -1 stands for all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(size, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for places in texts(batch["places"]):
                total[np.frombuffer(places, np.int32)] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, held]), pa.array(np.r_[documents, total[held]])], ["term", "documents"])

    return count


def telling_weights(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """From ``NEUTRAL`` to 1: how surely the presence of each term tells toxic from clean examples.

    ``toxic`` and ``clean`` are the examples of each label that hold the term. The
    likelihood-ratio statistic of term against label is set against the value that the
    best of so many terms would reach by chance.
    """
    held, size = toxic + clean, all_toxic + all_clean

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    evidence = 2 * (
        part(toxic, held * all_toxic / size)
        + part(clean, held * all_clean / size)
        + part(all_toxic - toxic, (size - held) * all_toxic / size)
        + part(all_clean - clean, (size - held) * all_clean / size)
    )
    evidence = np.maximum(evidence, 0)
    return NEUTRAL + (1 - NEUTRAL) * evidence / (evidence + 2 * np.log(len(held) + 1))


class ExampleIndex:
    """The labelled examples as unit vectors over a vocabulary, searchable by cosine."""

    def __init__(self, weights: np.ndarray, examples: list[tuple[int, float, np.ndarray, np.ndarray]]):
        """``weights``: one for each term of the vocabulary; ``examples``: id, share of toxic labels, places of the terms and counts."""
        self.weights = weights
        self.prior = float(np.mean([label for _, label, _, _ in examples])) if examples else 0.0
        found = [(doc_id, label, at, self.vector(at, counts)) for doc_id, label, at, counts in examples]
        # Examples that share their heaviest term stand together, which keeps the largest weights of most blocks small.
        found = sorted((x for x in found if len(x[2])), key=lambda x: (x[2][x[3].argmax()], x[0]))
        self.ids = np.array([x[0] for x in found], np.int64)
        self.labels = np.array([x[1] for x in found], np.float64)
        self.place = {self.key(x[2], x[3]): i for i, x in enumerate(found)}
        self.blocks = -(-len(found) // BLOCK)
        sizes = np.array([len(x[2]) for x in found], np.int64)
        terms = np.concatenate([np.empty(0, np.int64), *(x[2] for x in found)])
        values = np.concatenate([np.empty(0), *(x[3] for x in found)]).astype(np.float32)
        holders = np.repeat(np.arange(len(found)), sizes)
        often = np.bincount(terms, minlength=len(weights)) > max(COMMON * len(found), BLOCK)
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        common = often[terms]
        dense = np.zeros((int(often.sum()), self.blocks * BLOCK), np.float32)
        dense[self.row[terms[common]], holders[common]] = values[common]
        self.dense = dense.reshape(len(dense), self.blocks, BLOCK)
        self.largest = self.dense.max(axis=2, initial=0)
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.starts = np.searchsorted(terms[rare], np.arange(len(weights) + 1))
        self.holders, self.values = holders[rare], values[rare]

    def vector(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The unit-length weights of terms."""
        values = (1 + np.log(counts)) * self.weights[at]
        return values / np.sqrt((values**2).sum()) if len(values) else values

    @staticmethod
    def key(at: np.ndarray, values: np.ndarray) -> bytes:
        return xxhash.xxh3_128_digest(at.astype(np.int32).tobytes() + values.tobytes())

    def nearest(self, at: np.ndarray, values: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of largest positive cosine as (cosine, position), ties to the first."""
        if not self.blocks:
            return []
        row = self.row[at]
        rare, weights = at[row < 0], values[row >= 0].astype(np.float32)
        starts, sizes = self.starts[rare], self.starts[rare + 1] - self.starts[rare]
        ends = np.cumsum(sizes)
        # All lists are read at once: each place of the result moved to its place in the index.
        read = np.repeat(starts - ends + sizes, sizes)
        read += np.arange(len(read))
        added = np.repeat(values[row < 0].astype(np.float32), sizes)
        added *= self.values[read]
        cosines = np.bincount(self.holders[read], added, self.blocks * BLOCK).astype(np.float32)
        row = row[row >= 0]
        bar = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        cosines = cosines.reshape(self.blocks, BLOCK)
        # Sums of rounded weights in another order differ in the last digits, hence the small margin.
        left = np.flatnonzero(cosines.max(axis=1) + weights @ self.largest[row] >= bar - 1e-5)
        cosines = cosines[left]
        for i, weight in zip(row, weights):
            cosines += weight * self.dense[i, left]
        cosines = cosines.ravel()
        places = (left[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        bar = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        near = np.flatnonzero((cosines >= bar) & (cosines > 0))
        near = near[np.lexsort((places[near], -cosines[near]))][:k]
        return list(zip(cosines[near].tolist(), places[near].tolist()))

    def score(self, at: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The toxic share of the votes, and the ids of the voters.

        An example with just the same terms has no vote, or every example would decide
        about itself. So equal texts have equal scores, labelled or not.
        """
        values = self.vector(at, counts)
        same = self.place.get(self.key(at, values))
        near = [x for x in self.nearest(at, values, NEIGHBOURS + 1) if x[1] != same][:NEIGHBOURS]
        votes = sum(cosine for cosine, _ in near)
        toxic = sum(cosine * self.labels[i] for cosine, i in near)
        return float((toxic + PRIOR_VOTE * self.prior) / (votes + PRIOR_VOTE)), [int(self.ids[i]) for _, i in near]


def example_index(docs: DataFrame, training: DataFrame) -> tuple[ExampleIndex, DataFrame]:
    """The index of ``training`` (``doc_id, text, label``), and every document with its terms in the index.

    The rarity of a term is that in all of ``docs``, whose terms are stored. Examples with the same terms are one, with the mean of their labels.
    """
    groups: dict[tuple, list] = {}
    rows = training.select("doc_id", "text", F.col("label").cast("int").alias("label"))
    for row in rows.mapInArrow(_example_terms, "doc_id bigint, label int, terms binary, counts binary").collect():
        groups.setdefault((bytes(row.terms), bytes(row.counts)), []).append((row.doc_id, row.label))
    examples = [
        (min(i for i, _ in found), sum(y for _, y in found) / len(found), np.frombuffer(terms, np.uint64), np.frombuffer(counts))
        for (terms, counts), found in groups.items()
    ]
    held = np.concatenate([np.empty(0, np.uint64), *(x[2] for x in examples)])
    vocabulary, at = np.unique(held, return_inverse=True)
    labels = np.repeat([x[1] for x in examples], [len(x[2]) for x in examples]) if examples else np.empty(0)
    toxic, clean = (np.bincount(at, y, len(vocabulary)) for y in (labels, 1 - labels))
    all_toxic = sum(x[1] for x in examples)

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = saved(docs.mapInArrow(_known_terms(vocabulary), "doc_id bigint, places binary, counts binary"))
    counted = docs.select("places").mapInArrow(_documents_with(len(vocabulary)), "term bigint, documents bigint")
    # One row per term of the examples.
    found = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    term, documents = (found[c].to_numpy() for c in ("term", "documents"))
    frequency = np.ones(len(vocabulary))
    frequency[term[term >= 0]] = documents[term >= 0]
    rarity = np.log1p(documents[term < 0].sum() / frequency)
    places = np.split(at, np.cumsum([len(x[2]) for x in examples])[:-1]) if examples else []
    examples = [(doc_id, label, own, counts) for (doc_id, label, _, counts), own in zip(examples, places)]
    return ExampleIndex(rarity * telling_weights(toxic, clean, all_toxic, len(examples) - all_toxic), examples), docs


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every document, learnt from ``labels.toxic``.

    ``evidence`` lists the labelled examples that voted, nearest first. A text that
    shares no term with any example, NULL and empty ones too, gets the share of toxic
    examples. ``held_out`` marks the documents whose labels were not learnt from, and
    ``predicted`` is 1 from a score of 0.7. Every row gives one row, repeated rows and
    NULL ids too.
    """
    index, docs = example_index(docs, saved(training_rows(docs, labels, "toxic", FOLDS, TEST_FOLD, EXAMPLES)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = zip(texts(batch["places"]), texts(batch["counts"]))
            found = [index.score(np.frombuffer(at, np.int32), np.frombuffer(counts, np.int32)) for at, counts in terms]
            columns = [pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "score", "evidence"])

    return docs.mapInArrow(scores, "doc_id bigint, score double, evidence array<bigint>").select(
        "doc_id",
        held_out(FOLDS, TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )
