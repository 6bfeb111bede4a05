"""Near-duplicates and repeated passages against brute force over small made-up corpora."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logframe.llm import near_duplicates as near
from logframe.llm import repeated_passages
from logframe.llm.components import connected_components


def _texts(seed):
    """Random texts, copies of them with a few words changed, and texts that share a passage."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(2000)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 120))] for _ in range(25)]
    texts = [" ".join(words) for words in base]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words).upper() if rng.random() < 0.1 else " ".join(words))
    return texts


def _shingles(text):
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("few, block, similarity", [(32, 1000, 85), (2, 7, 85), (1, 2, 85), (32, 1000, 80), (2, 7, 80)])
def test_links_match_brute_force(spark, documents, monkeypatch, few, block, similarity):
    monkeypatch.setattr(near, "FEW", few)
    monkeypatch.setattr(near, "BLOCK", block)
    texts = _texts(1)
    sets = [_shingles(text) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near.near_duplicates(documents(texts), similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }


def test_corpus_keeps_one_of_two_texts_that_are_four_fifths_alike(spark, documents):
    words = [f"word{i}" for i in range(100)]
    edited = [w if i not in (30, 60) else "changed" for i, w in enumerate(words)]  # 86 of 106 shingles are shared.
    kept = corpus_pipeline.drop_near_duplicates(spark, documents([" ".join(words), " ".join(edited), "another text"]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_corpus_drops_copies_without_an_id(spark, documents):
    docs = documents(["one two three four five six", "one two three four five six", "another text"])
    docs = docs.withColumn("doc_id", F.expr("nullif(nullif(doc_id, 1), 2)"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id is None, r.text) for r in kept) == [(False, "one two three four five six"), (True, "another text")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("group, bits", [(100_000, 4), (1, 4), (100_000, 1 << 30)])
def test_repeated_strings_match_brute_force(spark, documents, monkeypatch, group, bits):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    # With so many bits for each rank, the table is too small and joins find the anchors.
    monkeypatch.setattr(repeated_passages, "BITS_PER_RANK", bits)
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = letters(450)
    texts = [letters(300), shared, letters(50) + shared[100:380] + letters(90), shared[:199], shared[120:330] + "x", "a" * 450,
             None, "", letters(80) + shared[:210] + letters(5) + shared[:260], letters(700)]
    texts += [texts[0], "ab" * 99]
    raw = [(text or "").encode() for text in texts]
    counts = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    expected = {}
    for doc, text in enumerate(raw):
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    rows = repeated_passages.remove_repeated_passages(documents(texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("similarity", [80, 85, 95])
def test_near_signatures_share_an_index_entry(similarity):
    indexed, rng = near.indexed_symbols(similarity), np.random.default_rng(4)
    distance = near.largest_distance(indexed, similarity, near.UNSURE)
    ones = rng.integers(0, 2**16, (500, near.SYMBOLS)).astype(np.uint16)
    others = ones.copy()
    for row in others:
        row[rng.permutation(indexed)[:distance]] += 1
    # The worst case: errors spread over the chunks as evenly as they can be.
    others[0] = ones[0]
    others[0, np.arange(distance) % (indexed // 4) * 4 + np.arange(distance) // (indexed // 4)] += 1
    shared = np.zeros(500, bool)
    entries = near._index_entries(indexed)
    for a, b in zip(*(entries([pa.record_batch({"symbols": [r.tobytes() for r in s], "doc_id": range(500)})]) for s in (ones, others))):
        shared |= a["entry"].to_numpy() == b["entry"].to_numpy()
    assert shared.all()
