"""Jobs that follow users over time and check delivery, on small made-up tables with results worked out by hand."""

import json
import random

import pytest
from logframe.operators import running
from logframe.operators.running import recent_items, running_values
from logframe.plans import attribution, placement, rec_log, score_checks, training
from logframe.sources.tables import SCHEMAS, table_path
from logframe.streaming import label_exposures_stream, read_labels


@pytest.fixture
def put(spark, scratch):
    """Writes rows as a table and returns the folder of all tables."""

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(scratch, name))
        return scratch

    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def record(req_id, user="u", at="2026-05-01 10:00:00", items=()):
    data = [(item, str(item)) for item in items]
    return (at, (req_id, "home", (user,), ("spm", ("s", "p"))), ((data, ("v1",)),), {}, "20260501")


def test_running_values_match_a_plain_scan(spark):
    rng = random.Random(1)
    found = list({(rng.choice("ab"), rng.randrange(200)): rng.randrange(9) for _ in range(150)}.items())
    table = [(key, at, n, (n, "x") if n else None) for (key, at), n in found]
    df = spark.createDataFrame(table, "k string, at bigint, n bigint, most struct<n:bigint, s:string>")
    for span in (7, 10_000):
        got = {(r.k, r.at): (r.n, r.most and r.most.n) for r in running_values(df, ["k"], "at", ["n"], ["most"], span).collect()}
        for (key, at), _ in found:
            until = [n for (k, t), n in found if k == key and t <= at]
            assert got[key, at] == (sum(until), max(until) or None)


@pytest.mark.parametrize("partitions", [1, 40])
def test_recent_items_carry_over_many_ranges(spark, monkeypatch, partitions):
    """One user has most events, so their history passes through ranges that hold nobody else."""
    rng = random.Random(2)
    events = list({(rng.choice("aaaaab"), i // 2, rng.choice([None, *range(12)])) for i in range(400)})
    ranged = running.range_sorted
    monkeypatch.setattr(running, "range_sorted", lambda df, order: ranged(df, order, partitions))
    df = spark.createDataFrame(events, "who string, at bigint, item bigint")
    got = {(r.who, r.at): r.history for r in recent_items(df, "who", "at", "item", size=8).collect()}
    assert len(got) == sum(item is None for *_, item in events)
    for who, at in got:
        latest = {}
        for other, t, item in events:
            if other == who and t < at and item is not None:
                latest[item] = max(latest.get(item, -1), t)
        assert got[who, at] == sorted(latest, key=lambda item: (-latest[item], -item))[:8]


def test_history_holds_only_what_came_before(spark, put):
    put("rec_log", [record("r1"), record("r2"), record("r2", "v"), record("r3", None)])
    root = put("instances", [
        ("r1", 1, 100, True, "d"), ("r1", 2, 100, True, "d"), ("r1", 3, 150, False, "d"), ("r1", 1, 300, True, "d"),
        ("r2", 4, 200, True, "d"), ("r2", 4, 200, True, "d"), ("r3", 5, 50, True, "d"), ("r9", 6, 50, True, "d"),
    ])
    assert rows(attribution.user_recent_positives(spark, root)) == [
        ("u", "r1", 100, []), ("u", "r2", 200, [2, 1]), ("v", "r2", 200, []),
    ]


def test_last_touch_prefers_the_own_request_in_a_tie(spark, put):
    put("rec_log", [record("r1"), record("r2"), record("r3")])
    put("instances", [("r1", 1, 100, False, "d"), ("r2", 1, 100, True, "d"), ("r3", 1, 100, None, "d"), ("r1", 1, 5000, True, "d")])
    root = put("positive_labels", [
        ("r2", 1, 100, "s", "d"), ("r2", 1, 99, "s", "d"), ("r3", 1, 9000, "s", "d"), ("r3", 2, 9000, "s", "d"), ("gone", 1, 9000, "s", "d"),
    ])
    assert rows(attribution.last_touch_attribution(spark, root)) == [
        ("u", "r2", 1, 100, 3, 100, "r2"), ("u", "r2", 1, 99, 0, None, None),
        ("u", "r3", 1, 9000, 3, 5000, "r1"), ("u", "r3", 2, 9000, 0, None, None),
    ]


def callback(trace, creative, tag, pcvr, dt="20260501"):
    return (trace, creative, 1, "pay", tag, pcvr, 1, None, None, dt)


def test_an_arm_without_a_rest_has_no_interval(spark, put):
    root = put("conversion_scores", [callback(1, 1, "perfmThr_a", 0.5), callback(1, 1, "perfmThr_a", 0.5), callback(2, 2, "x#perfmThr_a", 0.1), callback(3, 2, "perfmThr_b", float("nan"))])
    [found] = rows(score_checks.arm_score_significance(spark, root))
    assert found[:3] == ("perfmThr_a", 2, 2) and found[3] == pytest.approx(0.3) and found[4:] == (None,) * 4


def test_interval_counts_creatives_not_callbacks(spark, put):
    table = [callback(i, i % 2, "perfmThr_a", 0.2 + 0.2 * (i % 2)) for i in range(100)]
    root = put("conversion_scores", table + [callback(100 + i, 5, None, 0.1) for i in range(10)])
    [found] = rows(score_checks.arm_score_significance(spark, root))
    # Each of the two creatives of the arm adds 50 * 0.1 / 100 to one side; the rest is constant.
    assert found[5:] == pytest.approx((0.2, 0.2 - 1.96 * 0.05 * 2**0.5, 0.2 + 1.96 * 0.05 * 2**0.5))


def test_runaway_share_needs_more_than_the_limit(spark, put):
    first = [callback(i, i if i > 1 else 1, None, 0.1) for i in range(1, 101)]
    second = [callback(1000 + i, 7 if i < 4 else 2000 + i, None, 0.1, "20260502") for i in range(200)]
    later = [callback(5000, 7, None, 0.1, "20260504")]
    root = put("conversion_scores", first + second + second[:50] + later)
    assert rows(score_checks.runaway_creatives(spark, root)) == [("20260502", 7, 4, 0.02, 0.01), ("20260504", 7, 1, 1.0, None)]


def test_rough_sort_recall_of_incomplete_rows(spark, put):
    root = put("placement_stats", [(1, 1, g, 200 - g, g, "d") for g in range(120)] + [(1, 1, 500, None, 900, "d"), (2, 1, 1, 5, None, "d")])
    # Rough sort: groups 0 to 99; callbacks: groups 20 to 119.
    assert rows(placement.rough_sort_recall(spark, root)) == [(1, 1, 100, 80, 0.8)]


def test_items_returned_together_count_requests_once(spark, put):
    together = [record(f"r{i}", items=(1, 2, 2, 3) if i < 5 else (1, 4)) for i in range(9)]
    root = put("rec_log", together + together[:3] + [record("r20", items=(3,))])
    assert rows(rec_log.items_returned_together(spark, root)) == [
        (1, 2, 5, pytest.approx(5 * 10 / (9 * 5))), (1, 3, 5, pytest.approx(5 * 10 / (9 * 6))), (2, 3, 5, pytest.approx(5 * 10 / (5 * 6))),
    ]


def test_audit_sets_orphans_aside(spark, put, scratch):
    put("rec_log", [record("r1"), record(None)])
    put("instances", [("r1", 1, 1, True, "d1"), ("r2", 1, 1, True, "d1"), ("r2", 1, 2, None, "d1"), ("r2", 1, 1, True, "d2")])
    root = put("positive_labels", [("r1", 1, 1, "s", "d2"), ("r1", 2, 1, "s", "d3"), ("r1", 2, 5, "s", "d3")])
    assert rows(training.training_join_audit(spark, root, f"{scratch}/orphans")) == [
        ("d1", 2, 1, 0, 0), ("d2", 1, 1, 1, 0), ("d3", 0, 0, 1, 1),
    ]
    assert rows(spark.read.parquet(f"{scratch}/orphans").select("dt", "req_id", "item_id", "lacks")) == [
        ("d1", "r2", 1, "request"), ("d2", "r2", 1, "request"), ("d3", "r1", 2, "exposure"),
    ]


def test_labels_arrive_late_and_survive_restarts(spark, scratch):
    shown, reported, out, state = (f"{scratch}/{name}" for name in ("shown", "reported", "out", "state"))

    def arrive(exposures, conversions):
        spark.createDataFrame(exposures, SCHEMAS["instances"]).write.mode("append").parquet(shown)
        spark.createDataFrame(conversions, SCHEMAS["positive_labels"]).write.mode("append").parquet(reported)
        label_exposures_stream(spark, shown, reported, out, state, wait=100, state_partitions=2)

    assert read_labels(spark, out).collect() == []
    arrive([("r", 1, 1000, None, "d"), ("r", 2, 1000, True, "d")], [("r", 1, 1101, "s", "d"), ("x", 1, 1000, "s", "d")])
    assert rows(read_labels(spark, out)) == [("r", 1, 1000, 0, None), ("r", 2, 1000, 0, None)]
    assert read_labels(spark, out, now=1100, wait=100).collect() == []
    arrive([("r", 1, 1050, None, "d"), ("r", 1, 1000, None, "d")], [("r", 2, 1100, "s", "d"), ("r", 2, 1000, "s", "d")])
    want = [("r", 1, 1000, 0, None), ("r", 1, 1050, 1, 1101), ("r", 2, 1000, 1, 1000)]
    assert rows(read_labels(spark, out)) == want
    label_exposures_stream(spark, shown, reported, out, state, wait=100, state_partitions=2)
    assert rows(read_labels(spark, out)) == want
