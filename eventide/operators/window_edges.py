"""Country changes that the alert rule misses because a window boundary lies between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.config import WINDOW_MICROS
from eventide.operators.records import RECORD_ID
from eventide.operators.tables import current_users
from eventide.session import join_small, tasks_for

# A user's records are taken in spans of so many windows, so that a frequent user is not one task.
SPAN_WINDOWS = 24


def edge_misses(txn: DataFrame, user_log: DataFrame, width_micros: int = WINDOW_MICROS) -> DataFrame:
    """Records without an alert though another country follows or precedes within a window's length.

    ``n_near`` counts the other records of the user that are less than
    ``width_micros`` away and name another country, ``nearest_us`` is the least
    distance to one. Records without a user or country are left out.

    Spans overlap by one window on each side, so each holds all neighbours of its
    own records. Inside a span, near records are counted as those of any country
    less those of the same one, without pairing them.
    """
    span = SPAN_WINDOWS * width_micros
    at = F.unix_micros("ts")
    records = txn.where(F.col("user_id").isNotNull() & F.col("country").isNotNull()).select(
        *RECORD_ID, "user_id", F.col("id").alias("transaction_id"), "ts", "country", at.alias("at"),
        F.explode(F.array_distinct(F.array(*[F.floor((at + d) / span) for d in (-width_micros, 0, width_micros)]))).alias("span"),
    )
    group = ["user_id", "span"]
    # So many tasks that each sorts a bounded number of records, however many there are.
    once = records.repartition(tasks_for(txn.sparkSession, txn.count()), *group).dropDuplicates([*group, *RECORD_ID])
    in_order = Window.partitionBy(*group).orderBy("at", *RECORD_ID)
    backwards = Window.partitionBy(*group).orderBy(F.desc("at"), *[F.desc(c) for c in RECORD_ID])
    near = (1 - width_micros, width_micros - 1)
    of_any = Window.partitionBy(*group).orderBy("at").rangeBetween(*near)
    of_same = Window.partitionBy(*group, "country").orderBy("at").rangeBetween(*near)
    window = Window.partitionBy(*group, F.floor(F.col("at") / width_micros))

    def nearest(order: WindowSpec) -> Column:
        """Distance to the last record before the present run of one country."""
        changed = F.lag("country").over(order) != F.col("country")
        return F.when(changed, F.lag("at").over(order))

    marked = (
        once.withColumn("flagged", F.min("country").over(window) != F.max("country").over(window))
        .withColumn("n_near", F.count("*").over(of_any) - F.count("*").over(of_same))
        .withColumn("before", nearest(in_order)).withColumn("after", nearest(backwards))
        .withColumn("before", F.last("before", ignorenulls=True).over(in_order))
        .withColumn("after", F.last("after", ignorenulls=True).over(backwards))
    )
    own = F.col("span") == F.floor(F.col("at") / span)
    missed = marked.where(own & ~F.col("flagged") & (F.col("n_near") > 0)).select(
        *RECORD_ID, "user_id", "transaction_id", "ts", "country", "n_near",
        F.least(F.col("at") - F.col("before"), F.col("after") - F.col("at")).alias("nearest_us"))
    known = join_small(missed, current_users(user_log).select("user_id"), "user_id", "left_semi")
    return known.select(missed.columns)
