"""Find the alerts that the live service never sent, and send them.

The batch rule over all records says what was due. What is missing from the
service's output was either late, or its user was unknown whenever the service
could have alerted it. Missed alerts are first written to a log and then appended to
the output, so a run that was broken off is completed by the next one, and a run
without new misses sends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.alerts import alerts
from eventide.operators.lateness import flag_late
from eventide.operators.records import RECORD_ID
from eventide.plans.alerts import alerts_dropping_late
from eventide.session import work_dir
from eventide.sources import tables
from eventide.streaming.alerts import ALERT_COLUMNS, arrived_transactions, run_live_users
from eventide.streaming.common import BATCH, read_batches, write_batch

# Batches of resent alerts are numbered after all batches of the service.
RESENT_BASE = 1 << 40


def missed_alerts(due: DataFrame, on_time: DataFrame, sent: DataFrame) -> DataFrame:
    """Rows of ``due`` that aren't in ``sent``, with the cause.

    ``on_time`` holds the alerts that remain due when late records are dropped.
    """
    missing = due.join(sent.select(RECORD_ID).distinct(), RECORD_ID, "left_anti")
    in_time = on_time.select(*RECORD_ID, F.lit("unknown_user").alias("cause"))
    return missing.join(in_time, RECORD_ID, "left").withColumn("cause", F.coalesce("cause", F.lit("late")))


def _without(rows: DataFrame, other: DataFrame | None) -> DataFrame:
    return rows if other is None else rows.join(other.select(RECORD_ID), RECORD_ID, "left_anti")


def resend(spark: SparkSession, missed: DataFrame, output: str, log: str) -> None:
    """Log the ``missed`` alerts that aren't in the ``log`` yet; append what the ``output`` lacks of the log."""
    logged = read_batches(spark, log)
    last = None if logged is None else logged.agg(F.max(BATCH)).first()[0]
    run = 0 if last is None else last + 1
    write_batch(_without(missed, logged), log, run)
    resent = read_batches(spark, output)
    if resent is not None:
        resent = resent.where(F.col(BATCH) >= RESENT_BASE)
    unsent = _without(read_batches(spark, log), resent).select(ALERT_COLUMNS)
    # Not sent at any point of the service's own progress.
    write_batch(unsent.withColumn("users_at", F.lit(None).cast("timestamp")), output, RESENT_BASE + run)


def resend_missed_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert service, then send what it missed; returns all alerts resent so far with their cause."""
    root = out_dir or work_dir(spark, "resend-alerts")
    # Finding what was late takes the same stream times as the service's replay.
    transactions, users = arrived_transactions(spark, data_dir), tables.user_log(spark, data_dir)
    output, log = run_live_users(spark, data_dir, root, slices=6, arrivals=transactions).emitted, f"{root}/resent"
    due = alerts(transactions, users)
    sent = read_batches(spark, output)
    if sent is None:
        sent = due.limit(0)
    else:
        sent = sent.where(F.col(BATCH) < RESENT_BASE)
    on_time = alerts_dropping_late(transactions, users, flags=flag_late(transactions))
    resend(spark, missed_alerts(due, on_time, sent), output, log)
    return read_batches(spark, log).drop(BATCH)
