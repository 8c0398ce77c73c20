"""Alerts on random small inputs equal a brute-force model of the rule, whatever the input order."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.alerts import alerts
from helpers import at, txn_table, user_table

record = st.tuples(
    st.sampled_from([None, 1, 2, 3]),               # user
    st.integers(min_value=0, max_value=50),          # minutes after midnight
    st.sampled_from([None, "A", "B", "a", "", "A "]),  # country
    st.integers(min_value=0, max_value=2),           # kafka partition
)


def model(rows, known):
    """Per (user, window): >= 2 distinct non-null countries; alert each record once."""
    once = {}
    for tid, user, ts, country, part, off in rows:
        once[(part, off)] = (tid, user, ts, country)
    groups = defaultdict(list)
    for key, (tid, user, ts, country) in once.items():
        if user is not None:
            groups[(user, int(ts.timestamp()) // 900)].append((key, tid, country))
    out = set()
    for (user, _), recs in groups.items():
        if user in known and len({c for _, _, c in recs if c is not None}) >= 2:
            out |= {(key[0], key[1], tid) for key, tid, _ in recs}
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(record, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_alerts_match_model_in_any_order(spark, recs, rnd):
    rows = [(i, user, at(minutes=m), country, part, i) for i, (user, m, country, part) in enumerate(recs)]
    rows += [rows[j] for j in range(0, len(rows), 4)]  # replays of some records
    rnd.shuffle(rows)
    users = user_table(spark, [(1, "one@example.test", at(day=-1), 0), (2, None, at(day=-1), 1)])
    got = {(r.kafka_partition, r.kafka_offset, r.transaction_id) for r in alerts(txn_table(spark, rows), users).collect()}
    assert got == model(rows, known={1})


def test_emissions_of_a_large_window_are_dealt_out_by_blocks(spark, monkeypatch):
    """Every trigger re-alerts all records before it, also across blocks of ranks."""
    from eventide.operators import alerts as A
    from helpers import at, txn_table, user_table

    monkeypatch.setattr(A, "BLOCK_RANKS", 4)
    txn = txn_table(spark, [(i, 1, at(seconds=i), "A" if i < 3 else "B") for i in range(20)])
    found = A.update_emissions(txn, user_table(spark, [(1, "one@example.test", at(0), 0)])).collect()
    pairs = {(r.trigger_offset, r.kafka_offset) for r in found}
    assert len(found) == len(pairs) and pairs == {(t, i) for t in range(3, 20) for i in range(t + 1)}
