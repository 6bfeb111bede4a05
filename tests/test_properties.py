"""Expressions checked against plain-Python versions on generated inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logframe.functions import (
    first_tag_containing,
    regex_extract_tag,
    split_item,
    strict_long,
)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

token = st.sampled_from(["perfmThr_", "perfmThr", "Huoshan", "x", "", " ", "中", "_", "P", "#", "##", "1"])
tags = st.one_of(st.none(), st.lists(token, max_size=8).map("".join))


def py_first_token(tag, marker="perfmThr_"):
    if tag is None:
        return ""
    return next((t for t in tag.split("#") if marker in t), "")


def py_regex(tag, marker="perfmThr"):
    if tag is None:
        return None
    m = re.search("(" + re.escape(marker) + ".*?)#", tag, re.S)
    return m.group(1) if m else ""


@SETTINGS
@given(values=st.lists(tags, min_size=1, max_size=20))
def test_tag_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(first_tag_containing("v"), regex_extract_tag("v")).collect()]
    assert got == [(py_first_token(v), py_regex(v)) for v in values]


fid_token = st.one_of(
    st.integers(min_value=MIN_LONG, max_value=MAX_LONG).map(str),
    st.integers(min_value=2**63, max_value=2**64).map(str),
    st.sampled_from(["", "nan", "123.0", "+5", "-", "0x1", "007", "-0"]),
)
fid_text = st.one_of(st.none(), st.lists(fid_token, max_size=10).map(" ".join))


def py_ids(text):
    if text is None:
        return None
    out = []
    for t in text.split(" "):
        ok = re.fullmatch(r"-?[0-9]+", t) and MIN_LONG <= int(t) <= MAX_LONG
        out.append(int(t) if ok else None)
    return out


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="|$#ab中 ", max_size=12)), min_size=1, max_size=15))
def test_split_item_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(split_item("v", "|", 0), split_item("v", "|", 1), split_item("v", "$#", 1)).collect()
    for v, r in zip(values, rows):
        parts = None if v is None else v.split("|")
        other = None if v is None else v.split("$#")
        assert r[0] == (None if v is None else parts[0])
        assert r[1] == (None if v is None or len(parts) < 2 else parts[1])
        assert r[2] == (None if v is None or len(other) < 2 else other[1])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="+-0123456789. x", max_size=22)), min_size=1, max_size=15))
def test_strict_long_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_long("v")).collect()]
    want = []
    for v in values:
        m = None if v is None else re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v)
        n = int(m.group(1)) if m else None
        want.append(n if n is not None and MIN_LONG <= n <= MAX_LONG else None)
    assert got == want
