"""Streams and increments: multi-batch runs equal the batch jobs; restarts and replays add nothing."""

import os

from pyspark.sql import functions as F

from compare import spark_rows
from eventide.catalog import JOBS
from eventide.plans.alerts import alerts_dropping_late
from eventide.sources import tables
from eventide.streaming.alerts import AlertState, alerts_incremental_upsert, read_alerts, run_alert_stream
from eventide.streaming.common import read_batches, write_batch
from eventide.streaming.splitter import run_splitter
from eventide.streaming.users import current_users_of, run_users_table


def _write_in_files(spark, df, folder, name, parts):
    """Land ``df`` as ``parts`` files of ascending offset ranges, written one after another."""
    top = df.agg(F.max("kafka_offset")).collect()[0][0]
    step = top // parts + 1
    for i in range(parts):
        (df.where((F.col("kafka_offset") >= i * step) & (F.col("kafka_offset") < (i + 1) * step))
           .coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet"))


def test_splitter_stream_restart_and_replays(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    lines = tables.text_lines(spark, src)
    staged = os.path.join(scratch, "in")
    _write_in_files(spark, lines, staged, "text_lines", 2)
    out = os.path.join(scratch, "out")
    run_splitter(spark, staged, out, max_files_per_trigger=1)
    first = spark_rows(spark.read.parquet(f"{out}/tokens").drop("_batch"))
    run_splitter(spark, staged, out, max_files_per_trigger=1)  # restart: nothing new
    assert spark_rows(spark.read.parquet(f"{out}/tokens").drop("_batch")) == first
    # A later file replays records already split: no token is emitted twice.
    lines.limit(50).coalesce(1).write.mode("append").parquet(f"{staged}/text_lines.parquet")
    run_splitter(spark, staged, out, max_files_per_trigger=1)
    assert spark_rows(spark.read.parquet(f"{out}/tokens").drop("_batch")) == first
    assert first == spark_rows(JOBS["split_values"](spark, src))


def test_users_stream_in_batches_equals_current_table(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    staged = os.path.join(scratch, "in")
    _write_in_files(spark, tables.user_log(spark, src), staged, "user_log", 3)
    table = run_users_table(spark, staged, os.path.join(scratch, "out"), max_files_per_trigger=1)
    assert spark_rows(current_users_of(spark, table)) == spark_rows(JOBS["users_current_table"](spark, src))


def test_incremental_alerts_equal_batch_for_any_split(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    want = spark_rows(JOBS["transaction_alerts"](spark, src))
    for n in (1, 3):
        out = os.path.join(scratch, f"inc{n}")
        assert spark_rows(alerts_incremental_upsert(spark, src, out, increments=n)) == want
    # Rerunning over finished increments changes nothing.
    assert spark_rows(alerts_incremental_upsert(spark, src, os.path.join(scratch, "inc3"), increments=3)) == want


def test_alert_stream_in_batches_equals_batch_with_late_drops(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    staged = os.path.join(scratch, "in")
    _write_in_files(spark, tables.txn_log(spark, src), staged, "txn_log", 3)
    _write_in_files(spark, tables.user_log(spark, src), staged, "user_log", 2)
    root = os.path.join(scratch, "out")
    state = run_alert_stream(spark, staged, root, drop_late=True, max_files_per_trigger=1)
    want = alerts_dropping_late(tables.txn_log(spark, src), tables.user_log(spark, src))
    assert spark_rows(read_alerts(spark, state)) == spark_rows(want)
    # A restart on the same checkpoints emits nothing new.
    before = spark.read.parquet(AlertState(root).candidates).count()
    run_alert_stream(spark, staged, root, drop_late=True, max_files_per_trigger=1)
    assert spark.read.parquet(AlertState(root).candidates).count() == before
    assert spark_rows(read_alerts(spark, state)) == spark_rows(want)


def test_native_update_stream_emits_only_true_alerts(spark, data_root, scratch):
    from eventide.streaming.alerts import run_native_update_stream
    from eventide.streaming.common import read_batches

    src = f"{data_root}/sf0.01"
    staged = os.path.join(scratch, "in")
    _write_in_files(spark, tables.txn_log(spark, src), staged, "txn_log", 3)
    _write_in_files(spark, tables.user_log(spark, src), staged, "user_log", 1)
    emitted = read_batches(spark, run_native_update_stream(spark, staged, os.path.join(scratch, "out"),
                                                           max_files_per_trigger=1))
    got = set(spark_rows(emitted.drop("_batch").distinct()))
    batch = set(spark_rows(JOBS["transaction_alerts"](spark, src)))
    # Spark's watermark drops some late records, so every emission is a batch alert
    # and most batch alerts are emitted; windows are re-emitted across batches.
    assert got <= batch and len(got) >= 0.9 * len(batch)
    assert emitted.select("_batch").distinct().count() >= 2


def test_live_users_alert_only_from_the_update_after_creation(spark, scratch):
    from helpers import at, txn_table, user_table
    from eventide.streaming.alerts import run_live_users
    from eventide.streaming.common import read_batches

    data = os.path.join(scratch, "tables")
    # Made-up topics: user 1 is created between two slices of transactions.
    txn_table(spark, [(1, 1, at(1), "A"), (2, 1, at(2), "B"), (3, 1, at(40), "A"), (4, 1, at(41), "C")]) \
        .write.parquet(f"{data}/txn_log.parquet")
    user_table(spark, [(1, "one@example.test", at(30), 0)]).write.parquet(f"{data}/user_log.parquet")
    state = run_live_users(spark, data, os.path.join(scratch, "out"), slices=2, files_per_slice=1)
    emitted = read_batches(spark, state.emitted)
    by_batch = {}
    for r in emitted.collect():
        by_batch.setdefault(r["_batch"], set()).add(r.transaction_id)
    assert list(by_batch.values()) == [{3, 4}]          # window 1 was flagged before the user existed
    assert sorted(r.transaction_id for r in read_alerts(spark, state).collect()) == [1, 2, 3, 4]


def test_a_batch_writes_few_files_into_each_folder(spark, scratch):
    rows = spark.range(4000, numPartitions=8).withColumn("day", F.col("id") % 5)  # every task holds every day
    for _ in range(2):  # the second write replaces the first
        write_batch(rows, f"{scratch}/days", 7, partition_by=("day",))
    for day in range(5):
        files = os.listdir(f"{scratch}/days/day={day}/_batch=7")
        assert len([name for name in files if name.endswith(".parquet") and not name.startswith(".")]) == 1
    assert read_batches(spark, f"{scratch}/days").agg(F.count("*"), F.sum("id")).first()[:] == (4000, 4000 * 3999 // 2)


def test_a_batch_computes_its_records_once(spark, scratch):
    from helpers import at, txn_table, user_table
    from eventide.streaming.alerts import apply_batch

    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(country):
        computed.add(1)
        return country

    state = AlertState(scratch)
    users = user_table(spark, [(1, "one@example.test", at(), 0)])
    for batch_id in range(3):
        # Made up: ten records a batch, one of them read twice, and one that the batch before held.
        rows = [(i, 1, at(i), "AB"[i % 2], 0, i) for i in range(max(batch_id * 10 - 1, 0), batch_id * 10 + 10)]
        batch = txn_table(spark, rows + rows[-1:]).withColumn("country", counted("country"))
        before = computed.value
        apply_batch(spark, state, batch_id, txn=batch, user_changes=users, drop_late=True, emit=True)
        assert computed.value - before <= len(rows) + 1
    assert sorted(r.transaction_id for r in read_alerts(spark, state).collect()) == list(range(30))
