"""Reviews of the alert rule and the erasure of deleted users, on small made-up tables."""

from eventide.operators.rule_review import backtest, spelling_only
from eventide.operators.tables import current_users, without_deleted_users
from helpers import at, txn_table, user_table


def outcomes(spark, rows, users, minutes=(5, 15, 30, 60), countries=(2, 3)):
    table = backtest(txn_table(spark, rows), user_table(spark, users), minutes, countries)
    return {(r.window_minutes, r.min_countries): tuple(r)[2:] for r in table.collect()}


def test_backtest_counts_what_each_rule_adds_and_drops(spark):
    users = [(1, "a@example.com", at(), 0), (2, None, at(), 1)]
    rows = [
        (10, 1, at(1), "PL"), (11, 1, at(6), "DE"),  # one quarter of an hour, two cells of five minutes
        (12, 1, at(20), "FR"), (13, 1, at(21), None),  # the next quarter, the same half hour
        (14, 2, at(1), "PL"), (15, 2, at(1), "DE"),  # a deleted user
    ]
    got = outcomes(spark, rows, users)
    assert got[15, 2] == (1, 1, 2, 0, 0)
    assert got[5, 2] == (0, 0, 0, 0, 2)
    assert got[30, 2] == got[60, 2] == got[30, 3] == (1, 1, 4, 2, 0)
    assert got[15, 3] == (0, 0, 0, 0, 2)


def test_backtest_counts_a_repeated_record_once(spark):
    rows = [(10, 1, at(1), "PL", 0, 0), (10, 1, at(1), "PL", 0, 0), (11, 1, at(2), "DE", 0, 1)]
    assert outcomes(spark, rows, [(1, "a", at(), 0)])[15, 2] == (1, 1, 2, 0, 0)


def test_backtest_has_a_row_for_each_rule_without_input(spark):
    got = outcomes(spark, [], [])
    assert len(got) == 8 and set(got.values()) == {(0, 0, 0, 0, 0)}


def test_spelling_only_ignores_case_white_space_and_empty_text(spark):
    rows = [
        (1, 1, at(1), "PL"), (2, 1, at(2), "\u00a0pl "), (3, 1, at(3), None),
        (4, 1, at(16), "PL"), (5, 1, at(17), "Poland"),  # a code and a name differ
        (6, 1, at(31), ""), (7, 1, at(32), "\t"),
        (8, 1, at(46), "ÉIRE"), (9, 1, at(47), "éire"), (10, 1, at(48), ""),
    ]
    got = spelling_only(txn_table(spark, rows), user_table(spark, [(1, "a", at(), 0)]))
    assert {r.window_start.minute: (r.country, r.spellings, r.n_alerts) for r in got.collect()} == {
        0: ("pl", ["PL", "\u00a0pl "], 3),
        30: (None, ["", "\t"], 2),
        45: ("éire", ["", "ÉIRE", "éire"], 3),
    }


def test_erasure_keeps_the_last_delete_and_what_follows(spark):
    log = user_table(spark, [
        (1, "old", at(9), 0), (1, None, at(1), 1), (1, "older", at(2), 2), (1, None, at(3), 3), (1, "new", at(1), 4),
        (2, "kept", at(), 5), (2, "kept too", at(), 6), (3, "gone", at(), 7), (3, None, at(), 8)])
    kept = without_deleted_users(log)
    assert sorted(r.kafka_offset for r in kept.collect()) == [3, 4, 5, 6, 8]
    assert sorted(current_users(kept).collect()) == sorted(current_users(log).collect())
    assert without_deleted_users(kept).count() == kept.count()
