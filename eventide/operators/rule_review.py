"""Reviews of the alert rule over the whole history: other parameters, and false alarms."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import WINDOW_MICROS
from eventide.operators.records import keyed_transactions
from eventide.operators.tables import current_users
from eventide.operators.windows import GROUP
from eventide.session import join_small

MINUTE = 60_000_000
# Minutes and countries of the rule in force.
PRESENT_RULE = (WINDOW_MICROS // MINUTE, 2)
# U+0009 to U+000D, the space and the no-break space.
WHITE_SPACE = "\t\n\x0b\x0c\r \u00a0"


def backtest(txn: DataFrame, user_log: DataFrame, window_minutes: Sequence[int],
             min_countries: Sequence[int]) -> DataFrame:
    """What each pair of a window length and a country count would have alerted.

    Records are first counted by user, cell and country, a cell being the
    longest interval that every window length is a multiple of. A span, the
    shortest interval that holds whole windows of every length, then has a few
    cells per user, each with no more countries than the rules tell apart; all
    rules are applied to it in one row.
    """
    present_minutes, present_countries = PRESENT_RULE
    lengths = sorted({*window_minutes, present_minutes})
    cell, span = gcd(*lengths) * MINUTE, lcm(*lengths) * MINUTE
    most = max(*min_countries, present_countries)
    micros = F.unix_micros("ts")
    known = current_users(user_log).select("user_id")
    records = keyed_transactions(txn).select(
        "user_id", "country", "kafka_partition", "kafka_offset",
        (micros - F.pmod(micros, F.lit(span))).alias("span"),
        F.floor(F.pmod(micros, F.lit(span)) / F.lit(cell)).cast("int").alias("cell"))
    cells = (
        records.groupBy("user_id", "span", "cell", "country")
        .agg(F.count_distinct("kafka_partition", "kafka_offset").alias("n"))
        .groupBy("user_id", "span", "cell")
        .agg(F.sum("n").alias("n"), F.slice(F.sort_array(F.collect_set("country")), 1, most).alias("countries")))
    spans = join_small(cells, known, "user_id").groupBy("user_id", "span").agg(
        F.collect_list(F.struct("cell", "n", "countries")).alias("cells"))

    def countries_by_window(minutes: int) -> Column:
        per_window = minutes * MINUTE // cell

        def distinct_countries(window: Column) -> Column:
            inside = F.filter("cells", lambda c: F.floor(c["cell"] / F.lit(per_window)) == window)
            return F.size(F.array_distinct(F.flatten(F.transform(inside, lambda c: c["countries"]))))

        return F.transform(F.sequence(F.lit(0), F.lit(span // (minutes * MINUTE) - 1)), distinct_countries)

    def flagged(c: Column, minutes: int, countries: int) -> Column:
        window = F.floor(c["cell"] / F.lit(minutes * MINUTE // cell)).cast("int")
        return F.get(F.col(f"w{minutes}"), window) >= countries

    def records_where(test) -> Column:
        return F.aggregate("cells", F.lit(0).cast("long"), lambda total, c: total + F.when(test(c), c["n"]).otherwise(0))

    def outcome(minutes: int, countries: int) -> Column:
        def now(c: Column) -> Column:
            return flagged(c, *PRESENT_RULE)

        def then(c: Column) -> Column:
            return flagged(c, minutes, countries)

        return F.struct(
            F.size(F.filter(f"w{minutes}", lambda n: n >= countries)).cast("long").alias("n_windows"),
            records_where(then).alias("n_alerts"),
            records_where(lambda c: then(c) & ~now(c)).alias("n_added"),
            records_where(lambda c: now(c) & ~then(c)).alias("n_dropped"))

    rules = [(m, c) for m in window_minutes for c in min_countries]
    counts = ["n_windows", "n_alerts", "n_added", "n_dropped"]
    counted = spans.withColumns({f"w{m}": countries_by_window(m) for m in lengths}).select(
        "user_id", *[outcome(*rule).alias(f"r{i}") for i, rule in enumerate(rules)])
    users = counted.groupBy("user_id").agg(
        *[F.sum(f"r{i}.{c}").alias(f"r{i}_{c}") for i in range(len(rules)) for c in counts])
    totals = users.agg(
        *[F.coalesce(F.sum(f"r{i}_{c}"), F.lit(0)).alias(f"r{i}_{c}") for i in range(len(rules)) for c in counts],
        *[F.count_if(F.col(f"r{i}_n_windows") > 0).alias(f"r{i}_n_users") for i in range(len(rules))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("window_minutes"), F.lit(c).alias("min_countries"),
                 *[F.col(f"r{i}_{name}").alias(name)
                   for name in ("n_windows", "n_users", "n_alerts", "n_added", "n_dropped")])
        for i, (m, c) in enumerate(rules)])))


def spelling_only(txn: DataFrame, user_log: DataFrame) -> DataFrame:
    """Alerted windows whose countries are one country, or none, once case and outer white space are gone.

    Such windows are found by the least and greatest value before and after
    cleaning, which aggregate before the shuffle; only theirs are listed.
    """
    keyed = keyed_transactions(txn)
    cleaned = F.nullif(F.lower(F.btrim("country", F.lit(WHITE_SPACE))), F.lit(""))
    same = F.col("_first").isNull() | (F.col("_first") == F.col("_last"))
    windows = (
        keyed.withColumn("_clean", cleaned).groupBy(*GROUP)
        .agg(F.min("country").alias("_lo"), F.max("country").alias("_hi"),
             F.min("_clean").alias("_first"), F.max("_clean").alias("_last"))
        .where((F.col("_lo") != F.col("_hi")) & same)
        .join(current_users(user_log).select("user_id"), "user_id", "left_semi")
        .select(*GROUP, F.col("_first").alias("_one")))
    return join_small(keyed, windows, GROUP).groupBy(*GROUP).agg(
        F.first("_one").alias("country"), F.sort_array(F.collect_set("country")).alias("spellings"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("n_alerts"))
