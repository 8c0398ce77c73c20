"""Tasks stay small however many records there are, and results don't depend on their number."""

from compare import spark_rows
from eventide import session
from eventide.operators import alerts
from eventide.operators.window_edges import edge_misses
from eventide.plans.users import join_known_users
from helpers import at, txn_table, user_table

USERS = [(1, "one@example.test", at(0), 0), (2, "two@example.test", at(0), 1)]


def test_emissions_are_dealt_out_by_their_number(spark, monkeypatch):
    transactions = txn_table(spark, [(i, 1, at(seconds=i), "AB"[i % 2]) for i in range(40)])
    for emissions in (alerts.update_emissions, alerts.update_emissions_asof):
        want = spark_rows(emissions(transactions, user_table(spark, USERS)))
        assert sum(want.values()) == sum(range(2, 41))
        monkeypatch.setattr(alerts, "EMISSIONS_PER_TASK", 20)
        found = emissions(transactions, user_table(spark, USERS))
        assert found.rdd.getNumPartitions() == 41
        assert spark_rows(found) == want
        monkeypatch.undo()


def test_edge_misses_are_dealt_out_by_the_records(spark, monkeypatch):
    transactions = txn_table(spark, [(i, 1 + i % 2, at(14 + i // 20 * 2, i), "AB"[i // 20]) for i in range(40)])
    want = spark_rows(edge_misses(transactions, user_table(spark, USERS)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    found = edge_misses(transactions, user_table(spark, USERS))
    assert found.rdd.getNumPartitions() == 20
    assert spark_rows(found) == want and want


def test_a_frequent_user_is_dealt_out_over_parts(spark, scratch, monkeypatch):
    rows = [(i, 1, at(i), "A", 0, i) for i in range(30)] + [(40, 2, at(1), "A", 0, 40), (41, 3, at(1), "A", 0, 41)]
    txn_table(spark, rows + rows[:5]).write.parquet(f"{scratch}/txn_log.parquet")
    user_table(spark, USERS).write.parquet(f"{scratch}/user_log.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    transactions = txn_table(spark, rows)
    dealt, users = session.spread_keys(transactions, user_table(spark, USERS), "user_id", "kafka_offset")
    assert {tuple(row) for row in dealt.groupBy("user_id", "_part").count().collect()} == {
        (1, 0, 10), (1, 1, 10), (1, 2, 10), (2, 0, 1), (3, 0, 1)}
    assert users.count() == 4
    found = [(row.transaction_id, row.email) for row in join_known_users(spark, scratch).collect()]
    assert sorted(found) == [*((i, "one@example.test") for i in range(30)), (40, "two@example.test")]
