"""Column expressions on small hand-built rows, including the awkward cases."""

from logframe.functions import (
    concat_columns,
    equality_flag,
    first_tag_containing,
    flag_label,
    integer_text_roundtrips,
    nested_field,
    pattern_flag,
    quotient_remainder,
    regex_extract_tag,
    replace_sentinel,
    split_item,
    strict_long,
    substring_chars,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df):
    return [r[0] for r in df.collect()]


def test_tag_rules_disagree_where_expected(spark):
    tags = [
        "aaa#perfmThr_Huoshan02#aaaaa",
        "a#perfmThr_Last",
        "a#x_perfmThr_Mid#b",
        "perfmThr_A#perfmThr_B#",
        "a#perfmthr_lower#b",
        "perfmThrNoUnderscore#b",
        "",
        None,
    ]
    df = one_col(spark, tags).select(regex_extract_tag("v").alias("r"), first_tag_containing("v").alias("t"))
    got = [(r.r, r.t) for r in df.collect()]
    assert got == [
        ("perfmThr_Huoshan02", "perfmThr_Huoshan02"),
        ("", "perfmThr_Last"),
        ("perfmThr_Mid", "x_perfmThr_Mid"),
        ("perfmThr_A", "perfmThr_A"),
        ("", ""),
        ("perfmThrNoUnderscore", ""),
        ("", ""),
        (None, ""),
    ]


def test_flag_and_label(spark):
    df = one_col(spark, ["x#Huoshan1", "huoshan", None]).select(pattern_flag("v", "%Huoshan%").alias("f"))
    out = df.select("f", flag_label("f", "Huoshan", "Huawei").alias("l")).collect()
    assert [(r.f, r.l) for r in out] == [(True, "Huoshan"), (False, "Huawei"), (None, "Huawei")]


def test_split_item_takes_literal_delimiters(spark):
    df = one_col(spark, ["aa|11", "bb", "|x", "", None, "a|b|c"])
    out = df.select(split_item("v", "|", 0).alias("a"), split_item("v", "|", 1).alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [("aa", "11"), ("bb", None), ("", "x"), ("", None), (None, None), ("a", "b")]
    multi = one_col(spark, ["x$##$y", "x$y"]).select(split_item("v", "$##$", 1).alias("b"))
    assert values(multi) == ["y", None]


def test_substring_counts_characters(spark):
    df = one_col(spark, ["b0676|retarget|300x250", "中文字符测试一二三四五六七八", "short", None])
    assert values(df.select(substring_chars("v", 6, 10))) == ["|retarget|", "试一二三四五六七八", "", None]


def test_strict_integer_parsing(spark):
    texts = [" 12 ", "+5", "007", "-9", "12.0", "12.503311", "1e2", "9223372036854775808", "", "x12", None]
    assert values(one_col(spark, texts).select(strict_long("v"))) == [12, 5, 7, -9] + [None] * 7
    keep = ["123", "-123", "0012", " 123", "+5", "12.5", "", None]
    assert values(one_col(spark, keep).select(integer_text_roundtrips("v"))) == [
        True, True, False, False, False, False, False, None
    ]


def test_sentinel_and_concat(spark):
    df = spark.createDataFrame([("null", "x"), (None, None), ("", "t"), ("Null", None)], "a string, b string")
    out = df.select(replace_sentinel("a", "hello_null").alias("r"), concat_columns("a", "b").alias("c")).collect()
    assert [(r.r, r.c) for r in out] == [("hello_null", "null,x"), (None, ""), ("", ",t"), ("Null", "Null")]


def test_quotient_remainder_floors(spark):
    df = one_col(spark, [1, 5, 6, -7, -40, 0, None], "int").select(quotient_remainder("v", 2).alias("q"))
    assert [(r.q.res1, r.q.res2) for r in df.collect()] == [
        (0, 1), (2, 1), (3, 0), (-4, 1), (-20, 0), (0, 0), (None, None)
    ]


def test_equality_flag_treats_two_nulls_as_equal(spark):
    df = spark.createDataFrame([(888, 887), (666, 666), (None, None), (1, None)], "a bigint, b bigint")
    assert values(df.select(equality_flag("a", "b"))) == [0, 1, 1, 0]


def test_nested_field_reads_maps_and_structs(spark):
    df = spark.createDataFrame(
        [({"oid": "1111"}, ("x",)), ({}, None), (None, ("y",))], "m map<string,string>, s struct<a:string>"
    )
    out = df.select(nested_field("m.oid").alias("oid"), nested_field("s.a").alias("a")).collect()
    assert [(r.oid, r.a) for r in out] == [("1111", "x"), (None, None), (None, "y")]
