"""Training-set, funnel, audit and session jobs on small tables with results worked out by hand."""

import json

import pytest

from logframe.plans import score_tables, traffic, training
from logframe.sources.tables import SCHEMAS, table_path


@pytest.fixture
def put(spark, scratch):
    """Writes rows as a table and returns the folder of all tables."""

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(scratch, name))
        return scratch

    return write


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def record(req_id, user="u", scene="home", version="v1", at="2026-05-01 10:00:00", items=()):
    return (at, (req_id, scene, (user,), ("spm", ("s", "p"))), ((list(items), (version,)),), {}, "20260501")


def exposure_tables(put):
    put("rec_log", [record("r1"), record("r1"), record("r2", scene=None), record("r3", version="v2")])
    put(
        "instances",
        [
            ("r1", 1, 100, True, "20260501"),
            ("r1", 1, 300, True, "20260502"),
            ("r1", 1, 900, False, "20260502"),
            ("r1", 2, 100, False, "20260501"),
            ("r1", 3, 100, True, "20260501"),
            ("r2", 4, 100, False, "20260501"),
            ("r9", 5, 100, None, "20260501"),
            ("r9", 6, 7300, False, "20260501"),
        ],
    )
    return put(
        "positive_labels",
        [
            ("r1", 1, 3700, "callback", "20260501"),
            ("r1", 1, 9000, "callback", "20260501"),
            ("r2", 4, 3699, "callback", "20260501"),
            ("r9", 6, 7299, "manual", "20260501"),
            ("gone", 7, 1, "manual", "20260501"),
        ],
    )


def test_training_set_leaves_out_keys_in_doubt(spark, put):
    found = training.labelled_training_set(spark, exposure_tables(put))
    assert rows(found, "req_id", "item_id", "label", "time", "user_id", "scene", "version") == [
        ("r1", 1, 1, 300, "u", "home", "v1"),
        ("r1", 2, 0, 100, "u", "home", "v1"),
    ]


def test_funnel_counts_requests_without_exposures(spark, put):
    found = training.rec_conversion_funnel(spark, exposure_tables(put))
    assert rows(found, *found.columns) == [
        ("home", "v1", 1, 3, 2, 1, 2 / 3, 0.5),
        ("home", "v2", 1, 0, 0, 0, None, None),
        (None, "v1", 1, 1, 0, 0, 0.0, None),
    ]


def test_delay_counts_whole_hours_and_early_labels(spark, put):
    found = training.label_delay_curve(spark, exposure_tables(put))
    assert rows(found, *found.columns) == [("callback", 0, 1, 0.5), ("callback", 1, 1, 1.0), ("manual", -1, 1, 1.0)]


def ad_line(req, results):
    return json.dumps({"req": req, "rsp": {"adResults": results}})


def test_audit_gives_each_line_one_class_and_keeps_the_bad_ones(spark, put, scratch):
    good = [{"adGroupId": 1, "creativeScores": [{"creative_id": 2, "pctr": 0.5}, {"creative_id": 3, "pctr": None}]}]
    # Deliberately broken lines, made up for this test.
    bad = {
        "": "malformed",
        "{} {}": "malformed",
        '{"rsp": {}}': "no_req",
        ad_line({"req_id": "a"}, []): "no_results",
        ad_line({"req_id": "a"}, [{"adGroupId": 1}]): "no_scores",
    }
    lines = [f" {ad_line({'req_id': 'a'}, good)} ", *bad]
    root = put("ad_log_lines", [(line, "20260501") for line in lines])
    found = traffic.ad_log_audit(spark, root, f"{scratch}/quarantine")
    assert rows(found, *found.columns) == [("20260501", 6, 2, 1, 1, 1, 1, 1)]
    kept = spark.read.parquet(f"{scratch}/quarantine")
    assert {(r["value"], r["class"]) for r in kept.collect()} == set(bad.items())


def test_users_under_two_arms_are_shared(spark, put):
    def line(req_id, user, tag):
        return (ad_line({"req_id": req_id, "user_id": user, "ppsABTag": tag}, None), "20260501")

    a, b = "x#perfmThr_A1", "perfmThr_B2#y"
    lines = [line("1", "u1", a), line("1", "u1", a), line("2", "u1", b), line(None, "u2", b), line("4", "u3", "none")]
    found = traffic.arm_user_overlap(spark, put("ad_log_lines", lines))
    assert rows(found, *found.columns) == [("perfmThr_A1", 1, 1, 1, 1.0), ("perfmThr_B2", 1, 2, 1, 0.5)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_visit_ends_after_a_longer_pause_only(spark, put, zone):
    # New York's clocks jump from 02:00 to 03:00 on this day.
    times = ["01:45:00", "02:15:00", "02:45:01", "03:00:00", "03:00:00"]
    log = [record(f"r{i // 2}", at=f"2026-03-08 {time}") for i, time in enumerate(times)]
    root = put("rec_log", [*log, record("other", user=None), record(None), record("r", at=None)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = rows(traffic.rec_user_sessions(spark, root), "session_start", "session_end", "requests")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [
        ("2026-03-08 01:45:00", "2026-03-08 02:15:00", 1),
        ("2026-03-08 02:45:01", "2026-03-08 03:00:00", 2),
    ]


def score(trace_id, pcvr, dt="20260501", req_time=1777564800, effect="pay"):
    return (trace_id, 1, 2, effect, "a#perfmThr_X#b", pcvr, req_time, '{"oid": "007", "slot_id": 3}', "brand|c", dt)


def test_detail_table_is_replaced_by_a_rerun(spark, put, scratch):
    root = put("conversion_scores", [score(1, 0.5), score(1, 0.5), score(2, None, req_time=None)])
    for _ in range(2):
        found = score_tables.conversion_detail_table(spark, root, f"{scratch}/details")
    assert rows(found, "trace_id", "arm", "oid", "slot_id", "brand", "request_day") == [
        (1, "perfmThr_X", "007", 3, "brand", "20260501"),
        (2, "perfmThr_X", "007", 3, "brand", None),
    ]


def test_drift_compares_with_the_last_day_that_has_scores(spark, put):
    first = [score(i, p) for i, p in enumerate([0.0, 0.1, 0.1, 0.2])]
    later = [score(i, p, "20260504") for i, p in enumerate([0.1, 0.3])]
    nothing = [score(9, None, "20260502"), score(9, float("nan"), "20260503"), score(9, 0.5, effect=None)]
    found = score_tables.score_drift_daily(spark, put("conversion_scores", first + later + nothing))
    assert rows(found, *found.columns) == [
        ("pay", "20260501", 4, None, None),
        ("pay", "20260504", 2, "20260501", 0.5),
        (None, "20260501", 1, None, None),
    ]
