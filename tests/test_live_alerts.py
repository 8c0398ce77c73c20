"""Alerts from expiring window state equal the other alert jobs and go out batch by batch."""

import os

from pyspark.sql import functions as F

from compare import spark_rows
from eventide.plans.alerts import alerts_dropping_late
from eventide.sources import tables
from eventide.streaming.common import read_batches
from eventide.streaming.live_alerts import USER_PARTS, run_live_alerts, still_known, transaction_alerts_live
from helpers import at, txn_table, user_table

COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start", "code", "message"]


def land(spark, df, folder, name, parts):
    """Land ``df`` as files of ascending offset ranges, written one after another."""
    top = df.agg(F.max("kafka_offset")).first()[0]
    step = top // parts + 1
    for i in range(parts):
        rows = df.where(F.col("kafka_offset").between(i * step, (i + 1) * step - 1))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_batches_equal_the_batch_job_and_a_restart_adds_nothing(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    transactions, users = tables.txn_log(spark, source), tables.user_log(spark, source)
    land(spark, transactions, f"{scratch}/in", "txn_log", 3)
    land(spark, users, f"{scratch}/in", "user_log", 2)
    # A replay of early records in a last file.
    transactions.where("kafka_offset < 200").coalesce(1).write.mode("append").parquet(f"{scratch}/in/txn_log.parquet")
    root = f"{scratch}/out"
    run_live_alerts(spark, f"{scratch}/in", root, max_files_per_trigger=1)
    found = still_known(spark, root)
    assert spark_rows(found.select(COLUMNS)) == spark_rows(alerts_dropping_late(transactions, users).select(COLUMNS))
    assert found.select("_batch").distinct().count() > 1
    published = spark_rows(read_batches(spark, f"{root}/alerts"))
    run_live_alerts(spark, f"{scratch}/in", root, max_files_per_trigger=1)
    assert spark_rows(read_batches(spark, f"{root}/alerts")) == published


def test_state_ends_with_the_grace_period_and_late_users_still_alert(spark, scratch):
    data, root = f"{scratch}/in", f"{scratch}/out"
    # Made-up topics: two countries in a window of day 0, then records of day 3.
    first = txn_table(spark, [(1, 7, at(1), "A", 0, 0), (2, 7, at(2), "B", 0, 1), (3, 8, at(3), "A", 0, 2)])
    first.coalesce(1).write.mode("append").parquet(f"{data}/txn_log.parquet")
    user_table(spark, [(8, "eight@example.test", at(0), 0)]).coalesce(1).write.mode("append").parquet(f"{data}/user_log.parquet")
    run_live_alerts(spark, data, root)
    assert still_known(spark, root).count() == 0  # user 7 isn't known yet
    later = txn_table(spark, [(4, 8, at(1, day=3), "A", 0, 3), (5, 8, at(4), "B", 0, 4)])  # the second one is late
    later.coalesce(1).write.mode("append").parquet(f"{data}/txn_log.parquet")
    run_live_alerts(spark, data, root)
    state = spark.read.format("statestore").option("stateVarName", "countries").load(os.path.join(root, "_checkpoint_windows"))
    assert [row[0] for row in state.select(F.timestamp_micros("key.window")).collect()] == [at(0, day=3)]
    user_table(spark, [(7, "seven@example.test", at(5, day=3), 1)]).coalesce(1).write.mode("append").parquet(f"{data}/user_log.parquet")
    run_live_alerts(spark, data, root)
    assert sorted(row.transaction_id for row in still_known(spark, root).collect()) == [1, 2]


def test_users_share_the_keys_of_the_window_state(spark, scratch):
    data, root = f"{scratch}/in", f"{scratch}/out"
    # Made-up topics: 40 users in one window; every other one names a second country, half of those in a later batch.
    users = range(1, 41)
    user_table(spark, [(u, f"{u}@example.test", at(), u) for u in users]).coalesce(1).write.parquet(f"{data}/user_log.parquet")
    first = [(u, u, at(1), "A") for u in users] + [(100 + u, u, at(2), "B" if u % 4 == 0 else None) for u in users]
    txn_table(spark, first).coalesce(1).write.parquet(f"{data}/txn_log.parquet")
    run_live_alerts(spark, data, root)
    assert sorted(r.transaction_id for r in still_known(spark, root).collect()) == sorted(
        n + u for u in users if u % 4 == 0 for n in (0, 100))
    second = [(200 + u, u, at(3), "B" if u % 2 == 0 else "A", 0, 200 + u) for u in users]
    txn_table(spark, second).coalesce(1).write.mode("append").parquet(f"{data}/txn_log.parquet")
    run_live_alerts(spark, data, root)
    assert sorted(r.transaction_id for r in still_known(spark, root).collect()) == sorted(
        n + u for u in users if u % 2 == 0 for n in (0, 100, 200))
    state = spark.read.format("statestore").option("stateVarName", "countries").load(os.path.join(root, "_checkpoint_windows"))
    assert 1 < state.count() <= USER_PARTS


def test_no_transactions(spark, scratch):
    txn_table(spark, []).write.parquet(f"{scratch}/txn_log.parquet")
    user_table(spark, []).write.parquet(f"{scratch}/user_log.parquet")
    assert transaction_alerts_live(spark, scratch).count() == 0
