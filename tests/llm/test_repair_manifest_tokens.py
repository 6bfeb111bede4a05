"""Conversation repair, Merkle manifests and byte-pair encoding against plain versions of themselves. All texts are made up."""

import hashlib
import heapq
import itertools
import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from logframe.llm import merkle
from logframe.llm.byte_pairs import BytePairs, decoder, encoder, long_word, short_words
from logframe.llm.conversation_repair import cheapest_repair, repair_conversations, repaired_turns
from logframe.llm.merkle import fold_proof, merkle_manifest

TURNS = "conv_id bigint, turn bigint, role string, text string"


def best_by_cost(shape):
    """The least (cost, edits) by trying all partial repairs in the order of their cost."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(shape) and last in ("", "a"):
            return cost, audit
        reply = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", at, reply))
        if at < len(shape):
            turn, cut_off = shape[at].lower(), shape[at].isupper()
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last))
            if turn != "-":
                heapq.heappush(queue, (cost + 2 + cut_off, audit + "R", at + 1, reply))
                if last + turn in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(queue, (cost + cut_off, audit + "K", at + 1, turn))


def test_cheapest_repair_of_every_short_conversation():
    for length in range(5):
        for turns in itertools.product("suaxSUAX-", repeat=length):
            assert cheapest_repair("".join(turns)) == best_by_cost(turns), turns
    rng = random.Random(3)
    for _ in range(300):
        shape = "".join(rng.choices("suaxUA-", k=rng.randint(5, 40)))
        assert cheapest_repair(shape) == best_by_cost(shape), shape


def test_very_long_conversation_is_repaired_in_time_that_grows_with_its_length():
    began = time.monotonic()
    cost, audit = cheapest_repair("uu-aUas" * 5000)
    assert time.monotonic() - began < 30
    turns = repaired_turns("uu-aUas" * 5000, audit)
    assert cost > 0 and len(turns) % 2 == 0


def test_faults_and_repair_of_a_conversation(spark):
    rows = [
        (1, 0, "user", "How?"),
        (1, 1, "assistant", "So."),
        (1, 1, "assistant", "So."),
        (1, 4, "user", " \t"),
        (1, None, "system", "Be kind."),
        (1, 5, "user", "And then"),
        (2, None, None, None),
        (None, 3, "tool", "Result."),
        (None, 4, "assistant", "Good!\n"),
    ]
    table = spark.createDataFrame(rows, TURNS).withColumns({"fault": F.lit("x"), "repair": F.lit(1), "turns": F.lit(None)})
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert len(found) == 3
    first = found[1]
    assert tuple(first)[1:8] == (2, 1, 1, 1, 2, 9, "KKKDDD")
    assert [tuple(t) for t in first.repaired] == [("system", "Be kind."), ("user", "How?"), ("assistant", "So.")]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert (found[None].cost, found[None].audit, found[None].illegal) == (2, "RK", 1)
    assert [t.role for t in found[None].repaired] == ["user", "assistant"]
    assert repair_conversations(table.limit(0)).collect() == []


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree over ``nodes`` and the siblings of each node, from bottom to top."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = nodes[node - node % 3 :][:3]
            siblings[leaf] += run[: node % 3] + run[node % 3 + 1 :]
            at[leaf] = node // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {None: 1, "": 2, "=": 9, "a": 10, "b": 31, "é": 3}
    ids = itertools.count()
    rows = [(next(ids), f"text\n{i}" if i % 4 else None, "en", source, i) for source, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, "b", None), (rows[-5][0], "other text", "en", "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.withColumns({"tree": F.lit("x"), "position": F.lit(7), "row": F.lit(1)})

    def leaf(row):
        doc_id, text, lang, source, n_chars = row
        fields = (doc_id, source, lang, n_chars, text)
        return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    want, tops = [], []
    sources = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    trees = {}
    for source in sources:
        leaves = sorted((row[0] is not None, row[0] or 0, leaf(row)) for row in rows if row[3] == source)
        top, siblings = plain_tree([x[2] for x in leaves])
        tops.append(top)
        trees[source] = leaves, siblings
    root, above = plain_tree(tops)
    for source, top, rest in zip(sources, tops, above):
        for (known, doc_id, node), own in zip(*trees[source]):
            want.append((doc_id if known else None, source, node, top, root, own + rest))
    found = merkle_manifest(docs, keep=F.col("text")).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    got = []
    for r in found:
        assert r.folded == root
        siblings = "".join(side.left + side.right for side in r.proof)
        got.append((r.doc_id, r.source, r.leaf, r.subroot, r.root, [siblings[i : i + 64] for i in range(0, len(siblings), 64)]))
    assert sorted(got, key=str) == sorted(want, key=str)
    if levels == 5:
        assert merkle_manifest(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_match_the_tokenizers_library(spark, tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer)
    rng = random.Random(5)
    signs = ["a", "the", " ", "\n", "\t", "  ", "é", "字", "🙂", "1", "'s", "'", "<|endoftext|>", "<|", "\x1c", "\x85", " ", " ", "\x00", "ing"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "lower" * 20_000, " " * 5000, "<|endoftext|>"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("word", F.lit(1))
    found = df.select("*", encoder(tokenizer)("text").alias("ids")).select("*", decoder(tokenizer)("ids").alias("back")).collect()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert df.limit(0).select(encoder(tokenizer)("text")).collect() == []


def test_decoding_leaves_out_unknown_ids_and_marks_half_characters(spark, tokenizer):
    pairs = BytePairs(tokenizer)
    half = pairs.ids["é".encode()[:1]]
    df = spark.createDataFrame([([pairs.ids[b"a"], 10**6, half],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in df.select(decoder(tokenizer)("ids")).collect()] == ["a�", "", ""]


def test_long_and_short_words_are_merged_alike(tokenizer):
    pairs = BytePairs(tokenizer)
    rng = random.Random(7)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 50))).encode() for _ in range(2000)]
    assert short_words(words, pairs) == [long_word(word, pairs) for word in words]


def test_other_kinds_of_tokenizers_are_refused(tokenizer, tmp_path):
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    other = tmp_path / "other.json"
    other.write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(ValueError, match="not a plain"):
        BytePairs(str(other))
