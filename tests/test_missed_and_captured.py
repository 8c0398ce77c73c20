"""Capturing a running service's alerts, and resending those it missed."""

import datetime as dt
from collections import Counter

from compare import spark_rows
from eventide.catalog import JOBS
from eventide.streaming.alerts import AlertState, alerts_stream_fresh_users
from eventide.streaming.capture import capture_alerts, capture_running_alerts, start_alert_service
from eventide.streaming.common import read_batches
from eventide.streaming.resend import resend_missed_alerts
from helpers import at, txn_table, user_table


def ids(df):
    return {(row.kafka_partition, row.kafka_offset) for row in df.collect()}


def test_capture_holds_the_first_slice_of_the_output(spark, data_root, scratch):
    source, length = f"{data_root}/sf0.001", dt.timedelta(days=12)
    sent = alerts_stream_fresh_users(spark, source, f"{scratch}/whole").collect()
    first = min(row.users_at for row in sent)
    want = Counter((r.user_id, r.transaction_id, r.code, r.message) for r in sent if r.users_at < first + length)
    service = start_alert_service(spark, source, f"{scratch}/captured")
    found = capture_alerts(spark, service, f"{scratch}/captured", length)
    assert {tuple(row)[:4]: row.n_captured for row in found.collect()} == want
    service.result()  # it goes on by itself and sends the rest
    assert read_batches(spark, AlertState(f"{scratch}/captured").emitted).count() == len(sent)
    assert 0 < sum(want.values()) < len(sent)


def test_missed_alerts_are_sent_once(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    found = resend_missed_alerts(spark, source, scratch)
    output = AlertState(scratch).emitted
    due, in_time = JOBS["transaction_alerts"](spark, source), ids(JOBS["transaction_alerts_stream"](spark, source))
    own = ids(read_batches(spark, output).where("users_at is not null"))
    assert ids(found) == ids(due) - own
    assert {(r.kafka_partition, r.kafka_offset): r.cause for r in found.collect()} == {
        i: "unknown_user" if i in in_time else "late" for i in ids(found)}
    after = spark_rows(read_batches(spark, output))
    assert ids(due) <= ids(read_batches(spark, output))
    assert spark_rows(resend_missed_alerts(spark, source, scratch)) == spark_rows(found)
    assert spark_rows(read_batches(spark, output)) == after


def test_causes_of_missed_alerts(spark, scratch):
    # Made up: user 1 turns up after its window's last record; a record of user 2 comes two days late.
    rows = [(1, 1, at(1), "A"), (2, 1, at(2), "B"), (3, 2, at(3), "A"), (4, 3, at(0, day=3), "A"), (5, 2, at(4), "B")]
    txn_table(spark, rows).write.parquet(f"{scratch}/in/txn_log.parquet")
    users = [(1, "one@example.test", at(0, day=2), 0), (2, "two@example.test", at(0), 1)]
    user_table(spark, users).write.parquet(f"{scratch}/in/user_log.parquet")
    found = resend_missed_alerts(spark, f"{scratch}/in", f"{scratch}/out")
    assert {row.transaction_id: row.cause for row in found.collect()} == {
        1: "unknown_user", 2: "unknown_user", 3: "late", 5: "late"}


def test_no_transactions(spark, scratch):
    txn_table(spark, []).write.parquet(f"{scratch}/txn_log.parquet")
    user_table(spark, []).write.parquet(f"{scratch}/user_log.parquet")
    assert capture_running_alerts(spark, scratch).count() == 0
    assert resend_missed_alerts(spark, scratch).count() == 0
