"""Reconciliation of an output against expected records.

Each check is a join, not a loop: expected rows are anti-joined, forbidden
rows are matched against pre-counted output tuples, and golden sets are
compared with set or multiset differences. Keys compare null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _on(left: str, right: str, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def tuple_counts(actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Output tuples with their multiplicity, aggregated partially before the shuffle."""
    return actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def expect_present(checks: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Checks for which no output row equals the check on ``cols``."""
    seen = actual.select(*cols).distinct()
    return checks.alias("c").join(seen.alias("a"), _on("c", "a", cols), "left_anti")


def expect_absent(checks: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Checks matched by at least one output row, with ``n_matches`` output rows each."""
    counts = tuple_counts(actual, cols)
    return (checks.alias("c").join(counts.alias("a"), _on("c", "a", cols), "inner")
            .select("c.*", F.col("a._n").alias("n_matches")))


def check_matches(checks: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every check with ``n_matches``, the number of equal output rows (0 when none)."""
    counts = tuple_counts(actual, cols)
    return (checks.alias("c").join(counts.alias("a"), _on("c", "a", cols), "left")
            .select("c.*", F.coalesce(F.col("a._n"), F.lit(0)).cast("long").alias("n_matches")))


def expect_conditions(actual: DataFrame, conditions: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One verdict per (name, quantifier, predicate) over the whole output, in one pass.

    Quantifier ``all`` passes when every row meets the predicate (an empty
    output passes), ``any`` when some row does, ``none`` when no row does.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_m{i}") for i, (_, _, pred) in enumerate(conditions)]
    one = actual.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("condition"), F.lit(q).alias("quantifier"),
                 F.col(f"_m{i}").alias("n_matching"), F.col("_total").alias("n_total"))
        for i, (name, q, _) in enumerate(conditions)])
    out = one.select(F.inline(rows))
    passed = (F.when(F.col("quantifier") == "all", F.col("n_matching") == F.col("n_total"))
              .when(F.col("quantifier") == "any", F.col("n_matching") > 0)
              .otherwise(F.col("n_matching") == 0))
    return out.withColumn("passed", passed)


def diff_sets(golden: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct golden tuples missing from the output and output tuples not in golden."""
    g = golden.select(*cols)
    a = actual.select(*cols)
    return (g.subtract(a).select(F.lit("missing").alias("side"), *cols)
            .unionByName(a.subtract(g).select(F.lit("unexpected").alias("side"), *cols)))


def diff_multisets(golden: DataFrame, actual: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per distinct tuple, how many more golden than output rows (missing) or the reverse."""
    g = tuple_counts(golden, cols).withColumnRenamed("_n", "_g")
    a = tuple_counts(actual, cols).withColumnRenamed("_n", "_a")
    joined = g.alias("g").join(a.alias("a"), _on("g", "a", cols), "full_outer")
    keys = [F.when(F.col("g._g").isNotNull(), F.col(f"g.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in cols]
    delta = F.coalesce(F.col("g._g"), F.lit(0)) - F.coalesce(F.col("a._a"), F.lit(0))
    return (joined.select(*keys, delta.alias("_d"))
            .where(F.col("_d") != 0)
            .select(F.when(F.col("_d") > 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"),
                    *cols, F.abs("_d").cast("long").alias("n")))


def suite_verdicts(findings: DataFrame) -> DataFrame:
    """One row per suite: checks, failed checks and whether all passed."""
    return (findings.groupBy("suite")
            .agg(F.count(F.lit(1)).alias("n_checks"), F.count_if(~F.col("passed")).alias("n_failed"))
            .withColumn("passed", F.col("n_failed") == 0))


def polarity_findings(checks: DataFrame, actual: DataFrame, cols: Sequence[str], label: Column) -> DataFrame:
    """Per check: whether its polarity holds against the output, with a readable message."""
    matched = check_matches(checks, actual, cols)
    passed = (F.when(F.col("polarity") == "present", F.col("n_matches") > 0)
              .when(F.col("polarity") == "absent", F.col("n_matches") == 0)
              .otherwise(F.lit(False)))
    message = (F.when(F.col("polarity") == "present",
                      F.when(passed, F.concat(F.lit("found expected "), label))
                      .otherwise(F.concat(F.lit("missing expected "), label)))
               .when(F.col("polarity") == "absent",
                     F.when(passed, F.concat(F.lit("no forbidden "), label))
                     .otherwise(F.concat(F.lit("found forbidden "), label, F.lit(" x"),
                                         F.col("n_matches").cast("string"))))
               .otherwise(F.concat(F.lit("unknown polarity "), F.coalesce(F.col("polarity"), F.lit("null")))))
    return matched.withColumn("passed", passed).withColumn("message", message)
