"""Jobs and operators on small tables made up for the tests, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from logframe.functions import quotient_remainder
from logframe.operators import infer_json_fields, join_anti, join_inner, join_multi_key, join_semi, lag_diff, pivot_first
from logframe.operators.filters import filter_contains, filter_contains_any, filter_isin, filter_like, filter_null, filter_sql
from logframe.plans import conversion, exposure, instances
from logframe.plans.rec_log import flatten_rec_log
from logframe.sources import workspace
from logframe.sources.tables import SCHEMAS

GOOD = '{"req": {"req_id": "r", "user_id": "u"}, "rsp": {"adResults": [{"adGroupId": 1, "creativeScores": [{"creative_id": 2, "pctr": 0.5}]}]}}'


def _write(spark, root, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("overwrite").parquet(f"{root}/{table}.parquet")


def test_inferred_types_of_fractions_and_odd_names(spark):
    texts = ['{"a": 2.0, "n": {"x y": null, "p": 1.0}}', '\n{"a": 3, "n": {"p": 12.0, "q r": 5}}', '{"a": "text"} xyz']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r.field: r.type for r in infer_json_fields(df, "v").collect()} == {"a": "double", "n": "struct<p:double,`q r`:bigint>"}


def test_inferred_fields_keep_their_names_and_skip_text_after_the_object(spark):
    texts = ['{"n": {"a, b": 1, "c: d": "x", "e: BIGINT>": null, "f: DOUBLE>": 2}}', '{"later": 1}]', '{"later": 1}] x']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    found = {r.field: r.type for r in infer_json_fields(df, "v").collect()}
    assert found == {"n": "struct<`a, b`:bigint,`c: d`:string,`f: DOUBLE>`:bigint>"}


def test_ad_log_is_parsed_once_per_job(spark, scratch, capsys):
    _write(spark, scratch, "ad_log_lines", [(GOOD, "20260501")])
    _write(spark, scratch, "conversion_scores", [])
    exposure.arm_exposure_lift(spark, scratch).explain("formatted")
    assert capsys.readouterr().out.count("from_json(") == 1


def test_filters(spark):
    rows = [(1, "Lake#x", 0.2), (2, "lake", None), (3, None, float("nan")), (4, "a.b", 0.9)]
    df = spark.createDataFrame(rows, "id int, tag string, score double")
    ids = lambda out: [r.id for r in out.orderBy("id").collect()]
    assert ids(filter_sql(df, "score > 0.5 and not isnan(score)")) == [4]
    assert ids(filter_like(df, "tag", "%Lake%")) == [1]
    assert ids(filter_isin(df, "tag", ["lake", "a"])) == [2]
    assert ids(filter_null(df, "score")) == [1, 3, 4] and ids(filter_null(df, "score", keep_null=True)) == [2]
    assert ids(filter_contains(df, "tag", ".")) == [4]
    assert ids(filter_contains_any(df, "tag", ["x", "k"])) == [1, 2]


def test_joins_with_missing_and_repeated_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "req string, item int")
    right = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), (None, 1, "z")], "req string, item int, source string")
    both = join_inner(left, right.select("req", "source"), "req").collect()
    assert sorted(map(tuple, both)) == [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("a", 2, "y")]
    keyed = join_multi_key(left, right, ["req", "item"]).collect()
    assert sorted(map(tuple, keyed)) == [("a", 1, "x"), ("a", 1, "y")]
    assert [tuple(r) for r in join_semi(left, right, ["req", "item"]).collect()] == [("a", 1)]
    assert join_anti(left, right, ["req", "item"]).count() == 3


def test_lag_and_quotients(spark):
    df = spark.createDataFrame([(30, 7.0), (10, 1.5), (20, None)], "t bigint, v double")
    out = lag_diff(df, "v", [F.col("t").asc()], prev_name="before", diff_name="diff", partitions=2).orderBy("t").collect()
    assert [(r.v, r.before, r["diff"]) for r in out] == [(1.5, None, 0.0), (None, 1.5, 0.0), (7.0, None, 0.0)]
    numbers = [5000000001, -7, -8, 0, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(n,) for n in numbers], "v bigint").select(quotient_remainder("v").alias("q"))
    assert [tuple(r.q) for r in df.collect()] == [divmod(n, 2) for n in numbers]


def test_pivot_uses_one_shuffle(spark):
    df = spark.createDataFrame([(1, "pay", 9, 0.1), (1, "pay", 3, 0.2), (2, "other", 1, 0.3)], "k int, kind string, t int, v double")
    out = pivot_first(df, "k", "kind", "v", "t", ["pay", "open"])
    assert sorted(map(tuple, out.collect())) == [(1, 0.2, None), (2, None, None)]
    planned = pivot_first(df, "k", "kind", "v", "t", ["pay", "open"])._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange") == 1


def test_spines_push_their_range_to_the_scan(spark, data_root):
    for job in (conversion.daily_score_spine, conversion.hourly_score_spine):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(req_time," in plan and "LessThan(req_time," in plan


def test_positive_instances_and_corrected_days(spark, scratch):
    first = [("r1", 1, 10, True, "d1"), ("r1", 1, 30, False, "d2"), ("r1", 1, 20, True, "d2"), ("r2", 5, 7, True, "d2")]
    _write(spark, scratch, "instances", first)
    _write(spark, scratch, "positive_labels", [("r1", 1, 99, "manual", "d3"), ("r1", 1, 98, "callback", "d3")])
    assert [tuple(r) for r in instances.positive_instances(spark, scratch).collect()] == [("r1", 1, 20, True, 1)]
    merge = lambda: sorted(tuple(r) for r in instances.positive_instances_daily_merge(spark, scratch, f"{scratch}/state").collect())
    assert merge() == merge() == [("r1", 1, 20, 1), ("r2", 5, 7, 1)]
    _write(spark, scratch, "instances", [("r1", 1, 10, True, "d1"), ("r9", 2, 3, True, "d1")])
    assert merge() == [("r1", 1, 20, 1), ("r2", 5, 7, 1), ("r9", 2, 3, 1)]


def test_exposure_jobs(spark, scratch):
    # Log lines and scores made up for the test.
    line = '{"req": {"req_id": "%s", "ppsABTag": "%s"}, "rsp": {"adResults": [{"adGroupId": 1, "creativeScores": [{"creative_id": 2, "pctr": %s}]}]}}'
    _write(spark, scratch, "ad_log_lines", [(line % ("a", "x#perfmThr_A1", 0.5), "d1"), (line % ("b", "perfmThr_A1", 0.25), "d1"), ("{", "d1")])
    slot = '{"slot_id": 4}'
    score = lambda creative, tag, pcvr, day, info: (1, creative, 1, "pay", tag, pcvr, 0, info, None, day)
    _write(spark, scratch, "conversion_scores", [
        score(2, "perfmThr_A1#y", 0.004, "d1", slot), score(2, "perfmThr_A1#y", 0.2, "d1", slot), score(2, "perfmThr_A1", None, "d2", slot),
        score(2, "other", 0.9, "d1", "{}"), score(3, "perfmThr_A1", 0.9, "d1", slot),
    ])
    row = exposure.arm_exposure_lift(spark, scratch).collect()
    assert [tuple(r)[:3] for r in row] == [("perfmThr_A1", 1, 3)] and row[0].ratio_lt_0_005 == 0.3333
    assert row[0].mean_pcvr == pytest.approx(0.102) and row[0].lift == pytest.approx(1)
    assert [tuple(r) for r in exposure.creative_ctr_by_slot(spark, scratch).collect()] == [(4, "d1", 1, 2, 0.375)]


def test_records_without_a_required_field_are_skipped(spark):
    record = lambda req_id, items: ("2026-05-01 10:00:00", (req_id, "home", ("u",), ("s", ("e", "p"))), ((items, ("v",)),), {}, "d")
    df = spark.createDataFrame([record("r", [(1, "1"), (2, "2")]), record("r", None), record(None, [(3, "3")])], SCHEMAS["rec_log"])
    assert {r.item_id for r in flatten_rec_log(df).where("req_id is not null").collect()} == {1, 2}


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(Session())
