"""Output checks on small made-up outputs, with nulls compared null-safely."""

from eventide.operators import checks as C


def test_present_absent_and_diffs(spark):
    actual = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c")], "key long, tok string")
    expected = spark.createDataFrame([(10, 1, "a"), (11, None, "b"), (12, 3, "z"), (13, None, "a")],
                                     "check_id long, key long, tok string")
    missing = sorted(r.check_id for r in C.expect_present(expected, actual, ["key", "tok"]).collect())
    assert missing == [12, 13]
    found = sorted((r.check_id, r.n_matches) for r in C.expect_absent(expected, actual, ["key", "tok"]).collect())
    assert found == [(10, 2), (11, 1)]
    golden = spark.createDataFrame([(1, "a"), (3, "z"), (None, "b"), (None, "b")], "key long, tok string")
    sets = sorted(tuple(r) for r in C.diff_sets(golden, actual, ["key", "tok"]).collect())
    assert sets == [("missing", 3, "z"), ("unexpected", 2, "c")]
    multi = {tuple(r) for r in C.diff_multisets(golden, actual, ["key", "tok"]).collect()}
    assert multi == {("missing", 3, "z", 1), ("missing", None, "b", 1), ("unexpected", 1, "a", 1),
                     ("unexpected", 2, "c", 1)}


def test_conditions_on_empty_and_full_outputs(spark):
    from pyspark.sql import functions as F

    conds = [("positive", "all", F.col("x") > 0), ("some", "any", F.lit(True)), ("no_big", "none", F.col("x") > 9)]
    empty = spark.createDataFrame([], "x int")
    assert [(r.condition, r.passed) for r in C.expect_conditions(empty, conds).collect()] == [
        ("positive", True), ("some", False), ("no_big", True)]
    full = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    assert [(r.n_matching, r.n_total, r.passed) for r in C.expect_conditions(full, conds).collect()] == [
        (1, 3, False), (3, 3, True), (0, 3, True)]


def test_quantiles_within_tolerance(spark, data_root):
    from eventide.catalog import JOBS

    d = f"{data_root}/sf0.01"
    q = JOBS["window_state_size_quantiles"](spark, d).collect()[0]
    sizes = [len(r.items) for r in JOBS["user_window_lists"](spark, d).collect()]
    n = len(sizes)
    assert q.n_groups == n and q.max_size == max(sizes)
    for share, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert sum(s <= v for s in sizes) / n >= share - 0.01
        assert sum(s < v for s in sizes) / n <= share + 0.01
