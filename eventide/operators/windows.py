"""Per-(user, window) operators: lists, flags and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import WINDOW_MICROS
from eventide.functions.windows import shift

GROUP = ["user_id", "window_start"]


def flagged_windows(keyed: DataFrame) -> DataFrame:
    """(user_id, window_start) groups whose records name two or more distinct countries.

    "At least two distinct non-null values" equals "min differs from max", and
    min/max aggregate partially before the shuffle, so a hot user or window
    sends one row per task instead of its records. Copies of a record do not
    change min or max, so no de-duplication is needed here.
    """
    return (
        keyed.groupBy(*GROUP)
        .agg(F.min("country").alias("_lo"), F.max("country").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(*GROUP)
    )


def window_lists(keyed: DataFrame) -> DataFrame:
    """One row per (user, window): its records once each, in (ts, partition, offset) order.

    ``items`` is an array of struct(transaction_id, country), repeats of an id
    kept and null countries kept as elements. Copies of a record are equal
    structs, neighbours once the list is sorted, and dropped there.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "ts", "kafka_partition", "kafka_offset", "transaction_id", "country")))
    new = F.filter("_items", lambda x, i: (i == 0) | ~x.eqNullSafe(F.get("_items", i - 1)))
    return (
        keyed.groupBy(*GROUP)
        .agg(ordered.alias("_items"))
        .withColumn("_items", new)
        .select(
            *GROUP,
            shift("window_start", WINDOW_MICROS).alias("window_end"),
            F.transform("_items", lambda x: F.struct(
                x["transaction_id"].alias("transaction_id"), x["country"].alias("country"))).alias("items"),
        )
    )


def countries_of_lists(lists: DataFrame) -> DataFrame:
    """Lists with null countries removed, kept only when some country remains."""
    return (
        lists.select(*GROUP, F.filter(F.col("items.country"), lambda c: c.isNotNull()).alias("countries"))
        .where(F.size("countries") > 0)
    )


def multi_country(keyed: DataFrame) -> DataFrame:
    """Flagged windows with their record count and sorted distinct countries.

    One grouping: records are counted by their distinct ids, so copies count
    once without a separate de-duplication step.
    """
    return (
        keyed.groupBy(*GROUP)
        .agg(F.count_distinct("kafka_partition", "kafka_offset").alias("n_records"), F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.size("countries") >= 2)
        .select(*GROUP, shift("window_start", WINDOW_MICROS).alias("window_end"), "n_records", "countries")
    )


def _window_sizes(keyed: DataFrame, name: str) -> DataFrame:
    """Records per (user, window), each record once: distinct ids counted in one grouping."""
    return keyed.groupBy(*GROUP).agg(F.count_distinct("kafka_partition", "kafka_offset").alias(name))


def per_user_counts(keyed: DataFrame) -> DataFrame:
    """Records (once each) and distinct windows per non-null user.

    Counting per (user, window) first spreads a hot user over its windows;
    the per-user step then adds up one small row per window.
    """
    per_window = _window_sizes(keyed, "n")
    return per_window.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_windows"))


def group_size_quantiles(keyed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact group count and maximum, approximate p50/p90/p99 of records per (user, window)."""
    sizes = _window_sizes(keyed, "size")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_groups"),
        q.alias("_q"),
        F.max("size").alias("max_size"),
    ).select(
        "n_groups",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_size").cast("long").alias("max_size"),
    )
