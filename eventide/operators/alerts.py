"""The multi-country alert rule.

For each user and 15-minute tumbling window, when the window's transactions
name at least two different non-null countries, every transaction of that
window is alerted, provided the user is in the users table.

The batch plan builds no lists. Window flags come from a partial min/max
aggregate, the flagged (user, window) keys are joined back to the
transactions (broadcast when measured small), and only the alerted rows are
de-duplicated. The transactions are scanned twice for a few columns instead
of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import ALERT_CODE, ALERT_MESSAGE
from eventide.operators.records import RECORD_ID, keyed_transactions
from eventide.operators.tables import asof_join, asof_versions, current_users
from eventide.operators.windows import GROUP, flagged_windows
from eventide.session import join_small, materialize, tasks_for


def with_alert_fields(df: DataFrame, code: int = ALERT_CODE, message: str = ALERT_MESSAGE) -> DataFrame:
    return df.withColumn("code", F.lit(code).cast("long")).withColumn("message", F.lit(message))


def flagged_records(keyed: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Records (once each) of flagged windows; with ``users``, only windows of those users.

    ``users`` is any table with a ``user_id`` column, such as the current
    users table; its other columns are carried along.
    """
    flagged = flagged_windows(keyed)
    if users is not None:
        flagged = flagged.join(users, "user_id", "inner")
    hits = join_small(keyed, flagged, GROUP, "inner")
    return hits.dropDuplicates(RECORD_ID)


def alerts(txn: DataFrame, user_log: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Final alerts: one row per record of a flagged window of a known user."""
    known = users if users is not None else current_users(user_log).select("user_id")
    rows = flagged_records(keyed_transactions(txn), known.select("user_id"))
    return with_alert_fields(rows).select(
        "kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start", "code", "message")


def alerts_with_contacts(txn: DataFrame, user_log: DataFrame) -> DataFrame:
    """Alerts with the user's current email and phone number attached."""
    rows = flagged_records(keyed_transactions(txn), current_users(user_log))
    return rows.select("kafka_partition", "kafka_offset", "user_id", "transaction_id", "email", "phone_number")


# Ranks that one part of a window holds when its emissions are put together.
BLOCK_RANKS = 1000
# Emissions that one task puts together, about.
EMISSIONS_PER_TASK = 5_000_000


def _ranked_flagged(keyed: DataFrame) -> DataFrame:
    """Records of flagged windows, once each, ranked inside their window, as a written table.

    Adds ``_rank`` (1-based in (ts, partition, offset) order) and ``_first``
    (rank of the first record whose prefix is flagged).
    """
    flagged = flagged_windows(keyed)
    hits = join_small(keyed, flagged, GROUP, "inner")
    order = Window.partitionBy(*GROUP).orderBy("ts", "kafka_partition", "kafka_offset")
    prefix = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*GROUP)
    # Copies of a record are equal in (ts, partition, offset), so they are
    # adjacent in the window order: dropping a row equal to its predecessor
    # de-duplicates inside the window's own sort.
    copy = ((F.lag("kafka_partition").over(order) == F.col("kafka_partition"))
            & (F.lag("kafka_offset").over(order) == F.col("kafka_offset")))
    once = hits.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    ranked = (
        once.withColumn("_rank", F.row_number().over(order))
        .withColumn("_lo", F.min("country").over(prefix))
        .withColumn("_hi", F.max("country").over(prefix))
    )
    first = F.min(F.when(F.col("_lo") != F.col("_hi"), F.col("_rank"))).over(whole)
    return materialize(ranked.withColumn("_first", first).drop("_lo", "_hi"), "ranked-records")


def _emit(triggers: DataFrame, ranked: DataFrame, extra: list[str]) -> DataFrame:
    """Join each emitting trigger to the records of its window up to and including it.

    Windows are cut into blocks of ranks. A trigger meets all blocks up to its
    own, so a large window's emissions are spread by block over many tasks. Their
    number follows the emissions, which grow much faster than the records.
    """
    emissions = ranked.where(F.col("_rank") >= F.col("_first")).agg(F.sum("_rank")).first()[0] or 0
    tasks = tasks_for(ranked.sparkSession, emissions, EMISSIONS_PER_TASK)
    key = [*GROUP, "_block"]
    block = F.floor(F.col("_rank") / BLOCK_RANKS)
    records = ranked.select(
        *GROUP, block.alias("_block"), F.col("_rank").alias("_record_rank"), "kafka_partition", "kafka_offset", "transaction_id")
    reaching = triggers.select(
        F.col("kafka_partition").alias("trigger_partition"), F.col("kafka_offset").alias("trigger_offset"),
        *GROUP, *extra, "_rank", F.explode(F.sequence(F.lit(0).cast("long"), block)).alias("_block"))
    return reaching.repartition(tasks, *key).join(records.repartition(tasks, *key), key).where("_record_rank <= _rank").select(
        "trigger_partition", "trigger_offset", "kafka_partition", "kafka_offset",
        "user_id", "transaction_id", "window_start", *extra)


def update_emissions(txn: DataFrame, user_log: DataFrame) -> DataFrame:
    """Every alert an update-style stream emits, with the user known at the end.

    Each record that extends a flagged window (its prefix in (ts, partition,
    offset) order is flagged) re-alerts every record of the window so far.
    Output grows with the square of a flagged window's size, as the
    re-emissions themselves do.
    """
    ranked = _ranked_flagged(keyed_transactions(txn))
    known = current_users(user_log).select("user_id")
    triggers = ranked.where(F.col("_rank") >= F.col("_first"))
    triggers = triggers.join(known, "user_id", "left_semi")
    return with_alert_fields(_emit(triggers, ranked, []))


def update_emissions_asof(txn: DataFrame, user_log: DataFrame) -> DataFrame:
    """Update-style emissions with the user looked up when each trigger is emitted.

    The user version at the trigger is the latest user_log record (by ts, then
    offset) at or before the trigger's ts; a trigger emits only when that
    version is not a delete, and carries its email.
    """
    ranked = _ranked_flagged(keyed_transactions(txn))
    triggers = ranked.where(F.col("_rank") >= F.col("_first")).select(
        "kafka_partition", "kafka_offset", "user_id", "window_start", "ts", "_rank")
    looked_up = asof_join(triggers, asof_versions(user_log), key="user_id", ts="ts")
    emitting = looked_up.where(F.col("version.profile").isNotNull()).withColumn(
        "email", F.col("version.profile.email"))
    return with_alert_fields(_emit(emitting, ranked, ["email"]))
