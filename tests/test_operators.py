"""DataFrame operators on small hand-built tables, checked against plain-Python answers."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from logframe.operators import (
    cast_columns,
    explode_array,
    explode_map,
    group_collect_list,
    group_concat_pairs,
    group_count_value,
    group_mean,
    join_anti,
    join_semi,
    lag_diff,
    latest_per_key,
    number_rows,
    partition_count,
    pivot_first,
    rank_label,
    sort_with_position,
    threshold_ratios,
    top_k,
    top_n_complete_rows,
    top_n_per_group,
)
from logframe.operators.windows import boolean_preference


def test_group_mean_skips_missing_scores(spark):
    rows = [("banner", 0.5), ("banner", None), ("banner", 0.0), ("video", None), (None, 0.125)]
    df = spark.createDataFrame(rows, "slot string, score double")
    got = {r.slot: r.mean_score for r in group_mean(df, "slot", "score", "mean_score").collect()}
    assert got == {"banner": 0.25, "video": None, None: 0.125}


def test_threshold_ratios_null_when_nothing_below(spark):
    rows = [("a", 0.001), ("a", 0.02), ("a", None), ("a", float("nan")), ("b", 0.5), ("b", 0.7)]
    df = spark.createDataFrame(rows, "k string, p double")
    out = {r.k: r for r in threshold_ratios(df, "k", "p").collect()}
    a, b = out["a"], out["b"]
    assert a.total_cnt == 4 and b.total_cnt == 2
    assert a.ratio_lt_0_005 == 0.25 and a.ratio_lt_0_01 == 0.25 and a.ratio_lt_0_05 == 0.5 and a.ratio_lt_0_1 == 0.5
    assert b.ratio_lt_0_005 is None and b.ratio_lt_0_1 is None


def test_threshold_ratios_round_half_up(spark):
    rows = [("a", 0.0)] * 3 + [("a", 1.0)] * (20000 - 3)
    df = spark.createDataFrame(rows, "k string, p double")
    # 3 / 20000 = 0.00015 rounds to 0.0002.
    assert threshold_ratios(df, "k", "p", thresholds=(0.5,)).collect()[0].ratio_lt_0_5 == 0.0002


def test_ratios_never_fall_as_threshold_rises(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), rnd.choice([None, float("nan"), 0.0, 0.005, 0.01, rnd.random() / 5])) for _ in range(500)]
    out = threshold_ratios(spark.createDataFrame(rows, "k string, p double"), "k", "p").collect()
    for r in out:
        seen = [v for v in (r.ratio_lt_0_005, r.ratio_lt_0_01, r.ratio_lt_0_05, r.ratio_lt_0_1) if v is not None]
        assert seen == sorted(seen)


def test_group_lists_and_counts(spark):
    rows = [("x", "pay"), ("y", None), ("x", ""), ("x", "pay"), ("x", "Pay"), (None, "pay"), ("y", None)]
    df = spark.createDataFrame(rows, "site string, goal string")
    lists = {r.site: r.goals for r in group_collect_list(df, "site", "goal", "goals").collect()}
    assert lists == {"x": ["", "Pay", "pay", "pay"], "y": [], None: ["pay"]}
    counts = {r.site: r.n for r in group_count_value(df, "site", "goal", "pay", "n").collect()}
    assert counts == {"x": 2, "y": 0, None: 1}


def test_concat_pairs_keep_pairs_aligned(spark):
    df = spark.createDataFrame(
        [("q", "manual", -7), ("p", "callback", 40), ("p", "", 3), ("p", "callback", None), ("q", None, 2), ("r", None, 8)],
        "request string, source string, item bigint",
    )
    got = {r.request: r.mix for r in group_concat_pairs(df, "request", "source", "item", ["item"], "mix").collect()}
    assert got == {"p": "3callback40", "q": "manual-7", "r": ""}


def test_pivot_first_keeps_null_scores_and_lonely_keys(spark):
    rows = [(1, "pay", None, 5), (1, "pay", 0.3, 6), (1, "activate", 0.1, 9), (2, "other", 0.9, 1)]
    df = spark.createDataFrame(rows, "c bigint, e string, p double, t bigint")
    got = {r.c: (r.activate, r.pay) for r in pivot_first(df, "c", "e", "p", "t", ["activate", "pay"]).collect()}
    assert got == {1: (0.1, None), 2: (None, None)}


def test_latest_per_key_breaks_ties(spark):
    rows = [
        ("r", 1, 10, False, "d1"), ("r", 1, 10, True, "d0"), ("r", 1, 9, True, "d2"),
        ("r", 2, 5, None, "d3"), ("r", 2, 5, False, "d1"), ("s", 3, 1, None, "d1"), ("s", 3, 1, None, "d2"),
    ]
    df = spark.createDataFrame(rows, "req_id string, item_id bigint, time bigint, is_positive boolean, dt string")
    order = [F.col("time"), boolean_preference("is_positive"), F.col("dt")]
    got = sorted(tuple(r) for r in latest_per_key(df, ["req_id", "item_id"], order).collect())
    assert got == [("r", 1, 10, True, "d0"), ("r", 2, 5, False, "d1"), ("s", 3, 1, None, "d2")]


def test_rank_label_shares_ranks(spark):
    rows = [("c7", "pay", 0.1), ("c7", "pay", 0.3), ("c7", "pay", 0.3), ("c7", "pay", 0.9), ("c7", None, 0.4),
            ("c7", "order", 0.5), ("c9", "pay", 0.2)]
    df = spark.createDataFrame(rows, "creative_id string, effect_type string, pcvr double")
    out = rank_label(df, ["creative_id", "effect_type"], "pcvr", "effect_type", "place")
    got = sorted((r.pcvr, r.place) for r in out.collect())
    assert got == [(0.1, "pay(1)"), (0.2, "pay(1)"), (0.3, "pay(2)"), (0.3, "pay(2)"), (0.4, "(1)"), (0.5, "order(1)"), (0.9, "pay(4)")]


def test_partition_count_and_number_rows(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (None, 2, "d")], "s bigint, t bigint, x string")
    got = sorted((r.x, r.n) for r in partition_count(df, ["s", "t"], "n").collect())
    assert got == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]
    numbered = number_rows(df, ["s"], [F.col("x").desc()], "rank")
    assert sorted((r.x, r.rank) for r in numbered.collect()) == [("a", 3), ("b", 2), ("c", 1), ("d", 1)]
    assert number_rows(numbered, ["s"], [F.col("x")], "rank") is numbered


def test_top_n_keeps_ties_and_drops_incomplete_rows_first(spark):
    rows = [(1, 5, 10), (1, 5, 10), (1, 4, 11), (1, None, 12), (1, 3, None), (2, 1, 1)]
    df = spark.createDataFrame(rows, "site bigint, cnt bigint, grp bigint")
    order = [F.col("cnt").desc_nulls_last(), F.col("grp").desc_nulls_last()]
    top = top_n_per_group(df, "site", order, n=1)
    assert sorted(tuple(r) for r in top.collect()) == [(1, 5, 10, 1), (1, 5, 10, 1), (2, 1, 1, 1)]
    complete = top_n_complete_rows(df, "site", [F.col("grp").desc()], n=1)
    assert sorted(tuple(r) for r in complete.collect()) == [(1, 4, 11, 1), (2, 1, 1, 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_semi_and_anti_partition_the_left_side(spark):
    left = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None)], "req_id string, item_id bigint"
    )
    right = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 3)], "req_id string, item_id bigint")
    keys = ["req_id", "item_id"]
    semi = Counter(tuple(r) for r in join_semi(left, right, keys).collect())
    anti = Counter(tuple(r) for r in join_anti(left, right, keys).collect())
    assert semi == Counter({("a", 1): 2})
    assert semi + anti == Counter(tuple(r) for r in left.collect())


def test_explode_keeps_missing_elements_and_drops_missing_lists(spark):
    rows = [
        (1, ["sport", "sport", None], {"os": "ios", "net": None}),
        (2, [], {}),
        (3, None, None),
        (4, ["", "新闻"], {"语言": ""}),
    ]
    df = spark.createDataFrame(rows, "page int, tags array<string>, attrs map<string,string>")
    tags = Counter((r.page, r.tag) for r in explode_array(df, "tags", "tag", keep=["page"]).collect())
    assert tags == Counter({(1, "sport"): 2, (1, None): 1, (4, ""): 1, (4, "新闻"): 1})
    attrs = {tuple(r) for r in explode_map(df, "attrs", keep=["page"]).collect()}
    assert attrs == {(1, "os", "ios"), (1, "net", None), (4, "语言", "")}


def test_top_k_orders_before_limiting(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("v"), F.col("id"))
    got = [tuple(r) for r in top_k(df, [F.col("v").desc(), F.col("id")], 3).collect()]
    assert got == [(96, 96), (96, 193), (96, 290)]


def _brute_lag(rows, keys_idx, order_key, value_idx):
    ordered = sorted(rows, key=order_key)
    out, prev_key, prev_val, started = [], None, None, False
    for r in ordered:
        key = tuple(r[i] for i in keys_idx)
        prev = prev_val if started and key == prev_key else None
        cur = r[value_idx]
        diff = 0.0 if cur is None or prev is None else cur - prev
        out.append((*r, prev, diff))
        prev_key, prev_val, started = key, cur, True
    return out


def _norm(rows):
    def n(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 12)
        return v

    return Counter(tuple(n(v) for v in r) for r in rows)


def _lag_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        creative = rnd.choice([1, 1, 1, 2, 3, None])
        t = rnd.choice([None, 5, 5, 7]) if i % 9 == 0 else rnd.randrange(0, 50)
        score = rnd.choice([None, float("nan"), 0.0, rnd.random()])
        rows.append((creative, i, t, score))
    rows += rows[:20]
    return rows


def test_global_lag_matches_a_single_ordered_pass(spark):
    rows = _lag_rows(1)
    df = spark.createDataFrame(rows, "c bigint, trace bigint, t bigint, p double").select("trace", "t", "p")
    flat = [(r[1], r[2], r[3]) for r in rows]
    order = [F.col("t").asc_nulls_first(), F.col("trace").asc()]
    got = lag_diff(df, "p", order, prev_name="prev", diff_name="diff", partitions=7)
    key = lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0])
    want = _brute_lag(flat, (), key, 2)
    assert _norm(got.collect()) == _norm(want)


def test_keyed_lag_matches_per_key_passes(spark):
    rows = _lag_rows(2)
    df = spark.createDataFrame(rows, "c bigint, trace bigint, t bigint, p double")
    order = [F.col("t").asc_nulls_first(), F.col("trace").asc()]
    got = lag_diff(df, "p", order, keys=["c"], prev_name="prev", diff_name="diff", partitions=5)
    key = lambda r: (r[0] is not None, r[0] or 0, r[2] is not None, r[2] if r[2] is not None else 0, r[1])
    want = _brute_lag(rows, (0,), key, 3)
    assert _norm(got.collect()) == _norm(want)
    plan = got._jdf.queryExecution().executedPlan().toString().lower()
    # Rows and per-partition table both come from the one checkpointed, range-sorted copy.
    assert plan.count("scan existingrdd") >= 2 and "rangepartitioning" not in plan


def test_positions_follow_the_global_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, 1, 2])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    order = [F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last()]
    got = sorted((r.position, r.a, r.b) for r in sort_with_position(df, order, partitions=6).collect())
    desc_nulls_last = lambda v: (v is None, -(v or 0))
    want = sorted(rows, key=lambda r: (desc_nulls_last(r[0]), desc_nulls_last(r[1])))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(a, b) for _, a, b in got] == want


def test_row_numbers_with_a_hot_key_spread_over_partitions(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(20), rnd.choice([None, "x", "y"])) for _ in range(600)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, "k string, t bigint, x string")
    order = [F.col("t").desc(), F.col("x").asc_nulls_first()]
    got = number_rows(df, ["k"], order, "rn", partitions=9).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.rn, r.t, r.x))
    for k, numbered in by_key.items():
        numbered.sort()
        assert [rn for rn, _, _ in numbered] == list(range(1, len(numbered) + 1))
        keys = [(-t, x is not None, x or "") for _, t, x in numbered]
        assert keys == sorted(keys)
    assert Counter((r.k, r.t, r.x) for r in got) == Counter(rows)


def test_cast_columns_gives_null_instead_of_failing(spark):
    from pyspark.sql.types import LongType

    df = spark.createDataFrame([("7.9", "1"), ("12", "x"), (None, "2")], "a string, b string")
    out = cast_columns(df, {"a": "bigint", "b": LongType()}).collect()
    assert [(r.a, r.b) for r in out] == [(None, 1), (12, None), (None, 2)]


def test_json_schema_inference_on_built_rows(spark):
    from logframe.operators import infer_json_fields

    # Made-up JSON texts for the test, including malformed and non-object ones.
    texts = [
        '{"a": 1, "b": "x", "n": {"p": 1, "q": null}, "flag": true, "list": [1, 2]}',
        '{"a": 2.5, "n": {"p": 2, "r": "z"}, "gone": null, "big": 12345678901234567890}',
        '{"b": 7}',
        '[{"a": 1}]',
        '"text"',
        '{"a": 1, "b"',
        None,
        "{}",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.field: r.type for r in infer_json_fields(df, "s").collect()}
    assert got == {
        "a": "double",
        "b": "string",
        "n": "struct<p:bigint,r:string>",
        "flag": "boolean",
        "list": "array<bigint>",
        "big": "double",
    }
