"""Splitting follows Java's String.split: trailing empty tokens go, leading and inner ones stay."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.split import java_split
from eventide.plans.splitter import split_records

CASES = [
    ("abc", ["abc"]), ("a,b", ["a", "b"]), ("a,a", ["a", "a"]), ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]), ("a,b,,", ["a", "b"]), (",", []), (",,", []), ("", [""]),
    (" a , b", [" a ", " b"]), ("a,\n", ["a", "\n"]), ('"a,b",c', ['"a', 'b"', "c"]), (None, None),
]


def java_model(s):
    """String.split with limit 0: split, then drop trailing empty strings (all of them if all empty)."""
    if s == "":
        return [""]
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_fixed_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "v string")
    got = [r[0] for r in df.select(java_split("v").alias("t")).collect()]
    assert got == [want for _, want in CASES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=",ab \né́\"", max_size=12), min_size=1, max_size=20))
def test_matches_java_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(java_split("v")).collect()]
    assert got == [java_model(v) for v in values]


def test_multi_character_separator_keeps_line_break(spark):
    df = spark.createDataFrame([("a;;b;;\n;;;;",)], "v string")
    assert df.select(java_split("v", ";;")).collect()[0][0] == ["a", "b", "\n"]


def test_split_records_positions_and_null_keys(spark):
    # Made-up splitter records, including a null key and a null value.
    lines = spark.createDataFrame(
        [(None, "x,y,", 0, 1), ("k", None, 0, 2), ("k", ",z", 1, 3)],
        "key string, value string, kafka_partition int, kafka_offset long")
    got = sorted(tuple(r) for r in split_records(lines).collect())
    assert got == [(0, 1, 0, None, "x"), (0, 1, 1, None, "y"), (1, 3, 0, "k", ""), (1, 3, 1, "k", "z")]


def test_published_splitter_examples(spark):
    # Three keyed example lines and an unkeyed file of three lines, made up for the test.
    lines = spark.createDataFrame(
        [("k1", "abc,def,ghi", 0, 0), ("k2", "1,2,3", 0, 1), ("k3", "Alpha,Beta,Gamma", 0, 2)]
        + [(None, f"l{i}a,l{i}b,l{i}c", 1, i) for i in range(3)],
        "key string, value string, kafka_partition int, kafka_offset long")
    out = split_records(lines).where(F.col("key") == "k2").orderBy("position").collect()
    assert [r.token for r in out] == ["1", "2", "3"]
    assert split_records(lines).where(F.col("key").isNull()).count() == 9


def test_separator_that_overlaps_itself(spark):
    cases = [("baaa", ["b", "a"]), ("aab", ["", "b"]), ("baaaa", ["b"]), ("aaaa", []), ("", [""]), ("a", ["a"]), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    assert [r[0] for r in df.select(java_split("v", "aa")).collect()] == [want for _, want in cases]
