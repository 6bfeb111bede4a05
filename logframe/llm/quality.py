"""Text quality from hashed word n-grams and logistic regression trained by FTRL updates.

Each word counts as itself and as its shape (``Word,`` is ``Aa,``; ``AB-12`` is
``A-0``). Runs of one to three words tell the wording; those of shapes catch shouting,
stray symbols and markup whatever the language. The hashed n-grams of a text weigh the same and add up to
one, so a score is a sparse dot product: the mean of the n-grams' weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.llm.frames import texts
from logframe.llm.labelled import held_out, training_rows
from logframe.llm.words import run_hashes, word_hashes

BUCKETS = 1 << 18
# Words whose shapes each Python worker remembers, about 20 MB.
SHAPES = 100_000
FOLDS, TEST_FOLD = 5, 0
# Labelled documents learnt from at most, the models trained side by side, and passes over the documents.
TRAINING_DOCUMENTS, MODELS, PASSES = 20_000, 4, 6
# The mean of many weights is small; this brings scores into the range where the logistic curve bends.
SCALE = 20.0
THRESHOLD = 0.3

_SHAPES = bytes(
    0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b
    for b in range(256)
)
_REPEATS = re.compile(rb"(.)\1+", re.DOTALL)


class _Shapes(dict):
    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= SHAPES:
            self.clear()
        shape = self[word] = _REPEATS.sub(rb"\1", word.translate(_SHAPES))
        return shape


_shape_of = _Shapes().__getitem__


def features(text: bytes) -> np.ndarray:
    """The hash buckets of a text's n-grams, repeats included; bucket 0 stands for any text and is always there."""
    words = text.split()
    shapes = word_hashes(list(map(_shape_of, words)))
    hashes = word_hashes(words)
    grams = [run_hashes(kind, n) for kind in (shapes, hashes) for n in (1, 2, 3)]
    return np.concatenate([np.zeros(1, np.int64), *((g % np.uint64(BUCKETS - 1)).astype(np.int64) + 1 for g in grams)])


class FtrlModel:
    """Logistic regression with per-weight learning rates and an L1 penalty that keeps unused weights at zero."""

    def __init__(self, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (_logistic(weights @ values) - label) * values
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.rate
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _values(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    grams = features(text)
    at, counts = np.unique(grams, return_counts=True)
    values = counts * (SCALE / len(grams))
    values[0] = 1.0
    # All examples of a model stay in memory, so they are kept small.
    return at.astype(np.int32), values.astype(np.float32)


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["place", "doc_id", "text"])
    examples = [(_values((text or "").encode()), label) for text, label in zip(rows["text"], rows["label"])]
    model = FtrlModel()
    for _ in range(PASSES):
        for (at, values), label in examples:
            model.learn(at, values, label)
    return pd.DataFrame({"rows": [len(rows)], "weights": [model.weights().astype(np.float32).tobytes()]})


def train_quality_model(training: DataFrame) -> np.ndarray:
    """Weights from ``doc_id, text, label``: a few models learn from a share of the rows each and are averaged.

    The driver receives one fixed-size vector per model. Without rows all weights
    are zero, which scores every text 0.5.
    """
    models = (
        training.withColumn("place", F.xxhash64("doc_id", F.lit(1)))
        .groupBy(F.pmod("place", F.lit(MODELS)).alias("model"))
        .applyInPandas(_train, "rows bigint, weights binary")
        .collect()
    )
    if not models:
        return np.zeros(BUCKETS, np.float32)
    weights = np.stack([np.frombuffer(m.weights, np.float32) for m in models])
    return np.average(weights, axis=0, weights=[m.rows for m in models]).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score``: how likely each whole text is of good quality, from 0 to 1.

    A NULL or empty text gets the score of the constant term alone. Every row gives
    one row, repeated rows and NULL ids too.
    """

    def score(text: bytes) -> float:
        grams = features(text)
        constant = weights[0]
        return float(_logistic(constant + (float(weights[grams].sum()) - constant) * SCALE / len(grams)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([score(text) for text in texts(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(scores, "doc_id bigint, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learnt from ``labels.quality``.

    ``held_out`` marks the documents whose labels were not learnt from.
    ``predicted`` is 1 from a score of 0.3.
    """
    weights = train_quality_model(training_rows(docs, labels, "quality", FOLDS, TEST_FOLD, TRAINING_DOCUMENTS))
    return score_quality(docs, weights).select(
        "doc_id",
        held_out(FOLDS, TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
