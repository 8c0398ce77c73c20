"""As-of lookups and late-record flags against brute-force versions on small random data."""

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.operators.lateness import flag_late, late_flags, with_stream_time
from eventide.operators.tables import asof_join, asof_versions
from eventide.plans.alerts import alerts_dropping_late
from eventide.session import materialize
from helpers import at, txn_table, user_table


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    users, txns = [], []
    for off in range(60):
        users.append((rnd.randint(1, 4), None if rnd.random() < 0.2 else f"v{off}@example.test",
                      at(minutes=rnd.randint(0, 120)), off))
    for i in range(200):
        txns.append((i, rnd.randint(1, 5), at(minutes=rnd.randint(0, 130), seconds=rnd.random()), "A", 0, i))
    txn = txn_table(spark, txns).select("kafka_partition", "kafka_offset", "user_id", "ts")
    got = {}
    for r in asof_join(txn, asof_versions(user_table(spark, users)), bucket_micros=10 * 60 * 1_000_000).collect():
        got[r.kafka_offset] = None if r.version is None else (r.version.kafka_offset,)
    want = {}
    for i, user, ts, *_ in txns:
        cands = [(u_ts, off) for uid, email, u_ts, off in users if uid == user and u_ts <= ts]
        want[i] = (max(cands)[1],) if cands else None
    assert got == want


def test_late_flags_match_brute_force_across_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for part in (0, 1):
        t = at()
        for off in range(300):
            t = t + dt.timedelta(minutes=rnd.randint(0, 30))
            ts = t - dt.timedelta(days=2) if rnd.random() < 0.05 else t
            rows.append((off, 1, ts, "A", part, off))
    txn = txn_table(spark, rows + rows[:10])  # the first ten rows replayed
    got = {(r.kafka_partition, r.kafka_offset): r.late
           for r in late_flags(txn, block=16).collect()}
    want = {}
    for part in (0, 1):
        st = None
        for off, _, ts, _, p, _ in [r for r in rows if r[4] == part]:
            st = ts if st is None else max(st, ts)
            end = dt.datetime.fromtimestamp((int(ts.timestamp()) // 900 + 1) * 900, dt.timezone.utc).replace(tzinfo=None)
            want[(part, off)] = end <= st - dt.timedelta(minutes=1425)
    assert got == want
    assert sum(want.values()) > 0


def test_users_snapshot_and_latest(spark):
    from eventide.operators.tables import current_users, users_snapshot

    users = user_table(spark, [(1, "a@x.test", at(0), 0), (1, "b@x.test", at(10), 1), (2, "c@x.test", at(5), 2),
                               (2, None, at(20), 3)])
    assert sorted(tuple(r) for r in users_snapshot(users, at(7)).collect()) == [(1, "a@x.test", None),
                                                                               (2, "c@x.test", None)]
    assert [tuple(r) for r in current_users(users).collect()] == [(1, "b@x.test", None)]
    assert users.where(F.col("user_id") == 2).count() == 2


def test_late_records_are_found_from_known_stream_times(spark):
    rows = [(1, 1, at(1), "A"), (2, 1, at(0, day=3), "A"), (3, 1, at(2), "B"), (4, 1, at(1, day=3), "B")]
    txn, users = txn_table(spark, rows + [(3, 1, at(2), "B", 0, 2)]), user_table(spark, [(1, "one@example.test", at(0), 0)])
    known = alerts_dropping_late(txn, users, flags=flag_late(with_stream_time(txn)))
    assert sorted(r.transaction_id for r in known.collect()) == [2, 4]
    assert sorted(known.collect()) == sorted(alerts_dropping_late(txn, users).collect())


def test_written_stages_can_be_skipped_by_time(spark):
    stage = materialize(txn_table(spark, [(1, 1, at(1), "A")]).select("ts").coalesce(1))
    statistics = pq.ParquetFile(stage.inputFiles()[0].removeprefix("file://")).metadata.row_group(0).column(0)
    assert statistics.physical_type == "INT64" and statistics.is_stats_set
    assert [row.ts for row in stage.collect()] == [at(1)]
