"""Mixing, sharding, chat, licences, alignment, and the two classifiers on held-out documents."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logframe.llm import chat, decontamination, licences, mixing, quality, sharding, toxicity
from logframe.llm.words import run_hashes, word_hashes


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")}


def test_targets_are_shared_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("b", 100), (None, 100), ("a", 10), ("é", 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # a: 10 words, capped at 20. b weighs 2 and NULL 5 of the 315 - 20 left; NULL is capped at 200, so b gets the rest.
    assert found == {"a": 20.0, "b": 95.0, "é": 0.0, None: 200.0}


def test_taken_words_add_up_to_the_targets(spark, tables):
    mixed = mixing.mix_sources(tables["documents"]).select("row.*", "size", "target", "taken")
    assert mixed.where("taken > 2 * size or taken < 0").count() == 0
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 1 for r in per_source.collect())


def test_shards_are_even_and_stay_when_one_leaves():
    before = sharding.slot_table(["a", "b", "c", "d"], 1009)
    after = sharding.slot_table(["a", "b", "c"], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(x != y for x, y in zip(before, after) if x != 3)
    assert moved < 0.35 * 1009
    with pytest.raises(ValueError):
        sharding.slot_table(["a"], 1000)


def test_chat_texts_come_back_unchanged(spark):
    # Turns made up for the test; they hold the template's own control strings.
    turns = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> \\n", "", None, "plain", "<|"]
    roles = ["user", "assistant", "assistant", "tool\nx\\n", "assistant", "user"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(roles, turns))]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.chat_examples(df).orderBy("example").collect()
    assert [e.example for e in examples] == [1, 2, 4, 5]
    assert all(later.text.startswith(earlier.text) for earlier, later in zip(examples, examples[1:]))
    result = chat.conversation_digests(chat.chat_examples(df)).first()
    whole = "".join(f"{role}\n{text or ''}\n" for role, text in zip(roles, turns))
    learnt = "".join(text or "" for role, text in zip(roles, turns) if role == "assistant")
    assert (result.n_turns, result.loss_chars) == (6, len(learnt))
    assert result.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert result.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_licence_expressions():
    assert licences.read_expression("(MIT OR GPL-2.0) AND Apache-2.0") == ({"mit", "gpl-2.0", "apache-2.0"}, 0.2)
    assert licences.read_expression("MIT OR GPL-2.0 AND AGPL-3.0")[1] == 0.2
    assert licences.read_expression("GPL-2.0 WITH Classpath-exception-2.0")[1] == 0.35
    assert licences.read_expression("(MIT OR") == ({"mit"}, 0.2)
    assert licences.read_expression("whatever you like") is None


def test_licence_phrases_are_counted_by_word():
    text = "All rights reserved.\nUnder CC-BY or the General\nPublic-License; SPDX-License-Identifier: MIT".encode()
    assert licences.scan(text) == (15, 3, 0, 8, "cc-by,gpl,reserved", "cc-by,gpl,mit,reserved", 1.0)


def test_base_phrases_match_a_plain_search():
    rng = random.Random(4)
    parts = ["CC BY", "cc", "by ", "general-public\nlicense", "Lesser General Public License", "all rights", "reserved", "mit license", "é", "x1", "all rights reserved"]
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=rng.randint(0, 30)))
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        starts = [i for p in licences.BASE_PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert licences.scan(text.encode())[:4] == (len(words), len(starts), min(starts, default=None), max(starts, default=None))


def test_many_notices_take_time_in_proportion():
    began = time.monotonic()
    assert licences.scan(b"cc by " * 200_000)[1] == 200_000
    assert time.monotonic() - began < 10


def test_every_licence_expression_of_a_line_is_read():
    text = b"SPDX-License-Identifier: MIT, then SPDX-License-Identifier: GPL-3.0-only and licensed under the\nISC"
    assert licences.scan(text)[-2:] == ("gpl-3.0-only,mit", 0.7)


def test_alignment_of_edited_copies():
    item = np.arange(40)
    passage = np.r_[np.arange(100, 150), item[:10], 999, item[11:25], item[27:], np.arange(200, 260)]
    assert decontamination.align(item, item) == 1.0
    assert decontamination.align(item, passage) == pytest.approx((37 - 0.5 - 1.0) / 40)
    assert decontamination.align(item, np.arange(100, 200)) == 0.0


def test_edited_benchmark_items_are_found(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    item = rng.sample(words, 30)
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(300)]
    texts[7] += " " + " ".join(edited)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert [r.doc_id for r in decontamination.benchmark_matches(documents(texts), benchmark).collect()] == [7]


@pytest.mark.parametrize("copies, others", [(30, 400), (3, 20)])
def test_partial_copies_are_found_however_many_there_are(spark, documents, copies, others):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    item = rng.sample(words, 40)
    texts = [" ".join(rng.choices(words, k=60) + item[:30] + rng.choices(words, k=60)) for _ in range(copies)]
    texts += [" ".join(rng.choices(words, k=150)) for _ in range(others)] + [" ".join(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = decontamination.benchmark_matches(documents(texts), benchmark).collect()
    assert sorted(r.doc_id for r in found) == [*range(copies), copies + others]


def test_common_runs_of_words_pair_nothing(spark, documents):
    """A made-up phrase that stands in every text and in every item is no reason to compare them."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    phrase = "as one of the".split()
    items = [rng.sample(words, 12) + phrase + rng.sample(words, 12) for _ in range(5)]
    texts = [" ".join(rng.choices(words, k=30) + phrase + rng.choices(words, k=30)) for _ in range(100)] + [" ".join(items[0])]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    seeds = benchmark.mapInArrow(decontamination._item_seeds(0.5), "item_id bigint, at bigint, seed bigint, margin bigint")
    everything = [run_hashes(word_hashes(text.encode().split()), 3).view(np.int64).tolist() for text in texts]
    passages = spark.createDataFrame(list(enumerate(everything)), "doc_id bigint, seeds array<bigint>")
    common = run_hashes(word_hashes([w.encode() for w in phrase]), 3).view(np.int64).tolist()
    kept = {(r.item_id, r.seed) for r in decontamination.serving_seeds(seeds, passages).collect()}
    assert not {seed for item, seed in kept if item == 0} & set(common)
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(documents(texts), benchmark).collect()] == [(100, 0)]


def test_long_items_are_compared_whole(spark, documents):
    rng = random.Random(7)
    item = [f"word{i}" for i in range(600)]
    edited = [w if i % 6 else f"new{i}" for i, w in enumerate(item)]
    # Here three neighbouring words of the item are left in one place only.
    alone = [x for i in range(0, 600, 2) for x in (*item[i : i + 2], f"added{i}")]
    alone[450:453] = item[300:303]
    texts = [" ".join(item), " ".join(edited), " ".join(alone), " ".join(rng.choices(item, k=600))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "a short item")], "item_id bigint, text string")
    found = {r.doc_id: r.score for r in decontamination.benchmark_matches(documents(texts), benchmark).collect()}
    words = {word: i for i, word in enumerate({w for text in texts for w in text.split()})}
    numbers = [np.array([words[w] for w in text.split()]) for text in texts]
    assert found == {i: pytest.approx(decontamination.align(numbers[0], numbers[i])) for i in range(3)}


@pytest.mark.parametrize(
    "classify, label, least", [(quality.classify_quality, "quality", 0.98), (toxicity.classify_toxicity, "toxic", 0.96)]
)
def test_held_out_accuracy(spark, tables, classify, label, least):
    scored = classify(tables["documents"], tables["labels"]).join(tables["labels"], "doc_id").where(f"held_out and {label} is not null")
    rows = scored.select(label, "score").toPandas()
    good, bad = (rows.loc[rows[label] == y, "score"].to_numpy() for y in (1, 0))
    wins = (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean()
    assert wins > least


def test_example_search_equals_all_cosines(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "COMMON", 1 / 16)
    rng = np.random.default_rng(2)
    examples = []
    for i in range(400):
        terms = np.sort(rng.choice(300, rng.integers(0, 30), replace=False, p=np.arange(300, 0, -1) ** 2 / (np.arange(301) ** 2).sum()))
        examples.append((i, int(rng.integers(2)), terms, rng.integers(1, 4, len(terms))))
    index = toxicity.ExampleIndex(rng.random(300) + 0.1, examples)
    assert 0 < len(index.dense) < 300

    def dense(terms, counts):
        vector = np.zeros(300)
        vector[terms] = index.vector(terms, counts)
        return vector

    held = np.array([dense(*examples[i][2:]) for i in index.ids])
    for _, _, terms, counts in [x for x in examples if len(x[2])][:60]:
        best = np.sort(held @ dense(terms, counts))[::-1][:10]
        found = [cosine for cosine, _ in index.nearest(terms, index.vector(terms, counts), 10)]
        assert np.allclose(found, best[: len(found)], atol=1e-5) and np.allclose(best[len(found) :], 0, atol=1e-5)


def test_toxicity_votes_match_plain_cosines(spark):
    """Made-up texts. Equal texts have equal scores, and every score is the vote of the nearest other examples."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 20)) + ["awful"] * (i % 4 == 0)) for i in range(150)]
    texts += [*texts[:40], "", None, "nothing known"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.classify_toxicity(docs, labels).collect()}
    for i in range(40):
        assert found[i].score == found[150 + i].score and found[i].evidence == found[150 + i].evidence

    terms = [dict(zip(*toxicity.term_counts((text or "").encode()))) for text in texts]
    examples = [i for i in range(150) if not found[i].held_out]
    chosen = {tuple(terms[i].items()): i for i in reversed(examples)}
    share = {key: np.mean([i % 4 == 0 for i in examples if tuple(terms[i].items()) == key]) for key in chosen}
    vocabulary = sorted({t for key in chosen for t, _ in key})
    toxic, clean = (np.array([sum(y for key, y in side.items() if t in dict(key)) for t in vocabulary]) for side in (share, {k: 1 - y for k, y in share.items()}))
    rarity = np.log1p(len(texts) / np.array([sum(t in own for own in terms) for t in vocabulary]))
    all_toxic = sum(share.values())
    weights = rarity * toxicity.telling_weights(toxic, clean, all_toxic, len(share) - all_toxic)

    def unit(own):
        vector = np.array([w * (1 + np.log(own[t])) if t in own else 0 for t, w in zip(vocabulary, weights)])
        return vector / (np.sqrt((vector**2).sum()) or 1)

    vectors = np.array([unit(dict(key)) for key in chosen])
    toxic_share, prior = np.array(list(share[key] for key in chosen)), np.mean(list(share.values()))
    for i, own in enumerate(terms):
        cosines = vectors @ unit(own)
        cosines[[key == tuple(own.items()) for key in chosen]] = 0
        near = np.argsort(-cosines, kind="stable")[: toxicity.NEIGHBOURS]
        votes, prior_vote = cosines[near], toxicity.PRIOR_VOTE
        want = (votes @ toxic_share[near] + prior_vote * prior) / (votes.sum() + prior_vote)
        assert found[i].score == pytest.approx(want, abs=0.02)
