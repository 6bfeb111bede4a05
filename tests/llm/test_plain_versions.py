"""Mixing, sharding and quality scores against plain Python versions of the same rules."""

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logframe.llm import mixing, quality, sharding


def _targets(sizes, share=1.5, most=2):
    """Share out by weight, cap what is above its limit, and share the rest anew until nothing is."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[name] for name in free)
        full = {name for name in free if weight[name] * unit >= most * sizes[name]}
        if not full:
            return targets | {name: weight[name] * unit for name in free}
        targets |= {name: most * sizes[name] for name in full}
        left -= sum(most * sizes[name] for name in full)
        free -= full
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_mix_takes_a_prefix_of_each_source(spark, seed):
    rng = random.Random(seed)
    sources = ["web", "books", "Code", "é", None]
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choices(sources, (20, 4, 2, 1, 3))[0], i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, taken bigint")
    hashed = F.xxhash64("doc_id", "text", "source").alias("key")
    keys = {r.doc_id: r.key for r in docs.select("doc_id", hashed).collect()}
    expected, size = {}, {i: len(text.split()) for i, text, _, _ in rows}
    totals = {name: sum(size[r[0]] for r in rows if r[2] == name) for name in {r[2] for r in rows}}
    for name, target in _targets(totals).items():
        passes = int(target // totals[name]) if totals[name] else 0
        left = math.floor(target - passes * totals[name] + 0.5)
        for i in sorted((r[0] for r in rows if r[2] == name), key=keys.get):
            expected[i] = (pytest.approx(target), passes * size[i] + min(left, size[i]))
            left -= min(left, size[i])
    found = mixing.mix_sources(docs).select("row.doc_id", "target", "taken").collect()
    assert {r.doc_id: (r.target, r.taken) for r in found} == expected


def test_shards_claim_slots_by_preference(spark):
    names, slots = ["a", "b", "c", "d", "e"], 101
    orders = []
    for name in names:
        first, step = (xxhash.xxh3_64_intdigest(name.encode(), seed=seed) for seed in (1, 2))
        orders.append([(first + i * (step % (slots - 1) + 1)) % slots for i in range(slots)])
    assert all(sorted(order) == list(range(slots)) for order in orders)
    holder = {}
    while len(holder) < slots:
        shard = len(holder) % len(names)
        holder[next(slot for slot in orders[shard] if slot not in holder)] = names[shard]
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit(1).alias("slot"))
    placed = sharding.assign_shards(docs, names, slots)
    rows = placed.select("slot", "shard", F.pmod(F.xxhash64("row.doc_id"), F.lit(slots)).alias("wanted")).collect()
    assert len(rows) == 500
    assert all(r.slot == r.wanted and r.shard == holder[r.slot] for r in rows)


def test_model_learns_like_single_weights():
    rng = np.random.default_rng(5)
    model, z, n = quality.FtrlModel(), [0.0] * 6, [0.0] * 6

    def weight(i):
        if abs(z[i]) <= model.l1:
            return 0.0
        return -(z[i] - math.copysign(model.l1, z[i])) / ((model.smooth + math.sqrt(n[i])) / model.rate + model.l2)

    for _ in range(200):
        at = np.sort(rng.choice(6, 3, replace=False))
        values, label = rng.random(3), int(at[0] < 2)
        model.learn(at, values, label)
        weights = [weight(i) for i in at]
        error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, values)))) - label
        for i, w, v in zip(at, weights, values):
            before, n[i] = n[i], n[i] + (error * v) ** 2
            z[i] += error * v - (math.sqrt(n[i]) - math.sqrt(before)) / model.rate * w
    assert model.weights(np.arange(6)) == pytest.approx([weight(i) for i in range(6)])
    assert len(set(model.weights(np.arange(6)).round(3))) > 2


def test_scores_are_dot_products_of_the_learnt_features(spark, documents):
    weights = np.random.default_rng(6).normal(size=quality.BUCKETS).astype(np.float32)
    texts = ["One two, three two", "", None, "word", "a b " * 5000, "one  two\nTHREE"]
    found = {r.doc_id: r.score for r in quality.score_quality(documents(texts, ""), weights).collect()}
    for i, text in enumerate(texts):
        at, values = quality._values((text or "").encode())
        assert found[i] == pytest.approx(1 / (1 + math.exp(-float(weights[at] @ values))), abs=1e-4)
