"""The chain from documents to shards on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the stages use themselves.
CLASHING = ["key", "row", "dropped_key", "assigned_shard", "shard", "score", "size", "taken"]


@pytest.fixture
def corpus(spark, scratch):
    """Writes the tables of a corpus and returns their folder."""

    def write(documents, labels, benchmark):
        docs = spark.createDataFrame(documents, DOCUMENTS).selectExpr("*", *[f"'mine' as `{name}`" for name in CLASHING])
        docs.write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_stages_drop_what_they_should_and_keep_the_rest(spark, corpus):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    good = [" ".join(rng.choices(words, k=40)) + "." for _ in range(60)]
    junk = [" ".join(w + "###" for w in rng.choices(words, k=40)) for _ in range(30)]
    item = " ".join(rng.choices(words, k=30))
    texts = good + junk + [good[0], good[1] + " more", f"{item} {' '.join(rng.choices(words, k=20))}"]
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    rows += [(None, good[2], None, None, None), (None, " ".join(rng.choices(words, k=40)), None, None, None), (500, None, None, None, None), (501, "", "en", "s1", 0), rows[5], rows[5]]
    labels = [(i, int(i < 60), 0) for i in range(90)] + [(2000, 1, 0), (3, None, None)]
    root = corpus(rows, labels, [(1, item), (2, None), (None, item)])

    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), stage(spark, docs, root).schema)
        left[name] = docs.toPandas()
    columns = spark.read.parquet(f"{root}/documents.parquet").columns
    assert all(list(left[name].columns) == columns for name in list(left)[:-1])
    assert list(left["sharding"].columns) == [*columns, "assigned_shard_"]
    assert (left["sharding"][CLASHING] == "mine").all().all()

    ids = {name: set(found["doc_id"].dropna().astype(int)) for name, found in left.items()}
    assert not ids["quality"] & set(range(60, 90)) and set(range(60)) <= ids["quality"]
    assert {0, 1, 2, 92} <= ids["near_duplicates"] and not ids["near_duplicates"] & {90, 91}
    # The copy without an id is a duplicate like any other; the other row without an id has a text of its own.
    assert left["near_duplicates"]["doc_id"].isna().sum() == 1
    assert ids["decontamination"] == ids["near_duplicates"] - {92}
    assert (left["decontamination"]["doc_id"] == 5).sum() == 3
    assert ids["mixing"] <= ids["decontamination"] and ids["sharding"] == ids["mixing"]


def test_empty_tables_stay_empty(spark, corpus):
    root = corpus([], [], [])
    found = corpus_pipeline.run(spark, root)
    assert found.count() == 0 and found.columns[-1] == "assigned_shard_"
