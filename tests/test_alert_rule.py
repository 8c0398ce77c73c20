"""The multi-country rule on hand-built windows and small end-to-end scenarios."""

import pytest

from eventide.operators.alerts import alerts, update_emissions
from helpers import at, txn_table, user_table

KNOWN = [(1, "u1@example.test", at(day=-1), 0)]

# (case, [(minute offset in seconds, country)], expected alerts) for one known user.
CASES = [
    ("one country", [(60, "A"), (120, "A")], 0),
    ("both ends of a window", [(0, "A"), (14 * 60 + 59.999, "B")], 2),
    ("across a boundary", [(14 * 60 + 59.999, "A"), (15 * 60, "B")], 0),
    ("null is not a country", [(60, None), (120, "A")], 0),
    ("only nulls", [(60, None), (120, None)], 0),
    ("null in a flagged window", [(60, None), (120, "A"), (180, "B")], 3),
    ("case matters", [(60, "pl"), (120, "PL")], 2),
    ("empty string is a country", [(60, ""), (120, "A")], 2),
    ("trailing space matters", [(60, "PL "), (120, "PL")], 2),
]


@pytest.mark.parametrize("name,rows,expected", CASES, ids=[c[0] for c in CASES])
def test_rule_cases(spark, name, rows, expected):
    txn = txn_table(spark, [(i, 1, at(seconds=s), c) for i, (s, c) in enumerate(rows)])
    assert alerts(txn, user_table(spark, KNOWN)).count() == expected


def test_duplicate_record_counts_once_but_retries_count(spark):
    # A replayed record (same partition and offset) counts once; a retry with a new offset is a new record.
    txn = txn_table(spark, [(7, 1, at(1), "A", 0, 5), (7, 1, at(1), "A", 0, 5), (7, 1, at(1.01), "A", 0, 6),
                            (8, 1, at(2), "B", 0, 7)])
    assert alerts(txn, user_table(spark, KNOWN)).count() == 3


def test_unknown_deleted_and_null_users(spark):
    txn = txn_table(spark, [(1, None, at(1), "A"), (2, None, at(2), "B"),
                            (3, 2, at(1), "A"), (4, 2, at(2), "B"),
                            (5, 3, at(1), "A"), (6, 3, at(2), "B")])
    users = user_table(spark, [(3, "u3@example.test", at(day=-2), 0), (3, None, at(day=-1), 1)])
    assert alerts(txn, users).count() == 0


def test_user_published_twice_and_zero_key(spark):
    txn = txn_table(spark, [(1, 0, at(1), "Germany"), (2, 0, at(2), "Lithuania")])
    users = user_table(spark, [(0, "a@example.test", at(day=-2), 0), (0, "b@example.test", at(day=-1), 1)])
    assert sorted(r.transaction_id for r in alerts(txn, users).collect()) == [1, 2]


def test_latest_user_record_wins_by_offset_not_time(spark):
    # A late tombstone with an older ts but a greater offset deletes the user.
    txn = txn_table(spark, [(1, 5, at(1), "A"), (2, 5, at(2), "B")])
    users = user_table(spark, [(5, "x@example.test", at(day=-1), 0), (5, None, at(day=-3), 1)])
    assert alerts(txn, users).count() == 0


def test_manual_scenario_yields_no_alerts(spark):
    # Made-up manual-run data: the null-user transaction cannot join user 123,
    # and user 321 pays twice from one country, so nothing is alerted.
    txn = txn_table(spark, [(12345, None, at(1), None), (54321, 123, at(1.1), "Poland"),
                            (11111, 321, at(1.2), "France"), (22222, 321, at(1.3), "France")])
    users = user_table(spark, [(123, "a@example.test", at(day=-1), 0), (321, "b@example.test", at(day=-1), 1)])
    assert alerts(txn, users).count() == 0


def test_manual_scenario_with_two_countries(spark):
    txn = txn_table(spark, [(12345, 123, at(1), "Germany"), (54321, 123, at(1.1), "Poland"),
                            (11111, 321, at(1.2), "France"), (22222, 321, at(1.3), "France")])
    users = user_table(spark, [(123, "a@example.test", at(day=-1), 0), (321, "b@example.test", at(day=-1), 1)])
    got = sorted((r.user_id, r.transaction_id, r.code, r.message) for r in alerts(txn, users).collect())
    msg = "Two transactions from different counties in short time succession"
    assert got == [(123, 12345, 12, msg), (123, 54321, 12, msg)]


def test_update_emissions_reemit_prefixes(spark):
    # t1 A, t2 B, t3 null in one window: t2 emits t1,t2; t3 emits t1,t2,t3.
    txn = txn_table(spark, [(1, 1, at(1), "A"), (2, 1, at(2), "B"), (3, 1, at(3), None)])
    rows = sorted((r.trigger_offset, r.transaction_id) for r in update_emissions(txn, user_table(spark, KNOWN)).collect())
    assert rows == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]


def test_distinct_update_emissions_equal_final_alerts(spark, data_root):
    from eventide.catalog import JOBS

    d = f"{data_root}/sf0.01"
    emitted = {(r.kafka_partition, r.kafka_offset) for r in
               JOBS["alert_update_emissions"](spark, d).select("kafka_partition", "kafka_offset").distinct().collect()}
    final = {(r.kafka_partition, r.kafka_offset) for r in
             JOBS["transaction_alerts"](spark, d).select("kafka_partition", "kafka_offset").collect()}
    assert emitted == final
