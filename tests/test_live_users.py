"""The live user join equals the as-of join; live jobs return empty tables without transactions."""

from pyspark.sql import functions as F

from compare import spark_rows
from eventide.catalog import JOBS
from eventide.streaming.common import read_batches
from eventide.streaming.live_users import join_batch, join_users_live_stream
from helpers import at, txn_table, user_table


def test_live_join_equals_the_as_of_join(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    want = JOBS["join_users_as_of"](spark, source)
    for _ in range(2):  # the second run finds nothing new
        found = join_users_live_stream(spark, source, f"{scratch}/out", slices=3)
        assert spark_rows(found.select(want.columns)) == spark_rows(want)


def test_jobs_without_transactions_return_no_rows(spark, scratch):
    txn_table(spark, []).write.parquet(f"{scratch}/txn_log.parquet")
    user_table(spark, [(1, "one@example.test", at(1), 0)]).write.parquet(f"{scratch}/user_log.parquet")
    for name in ("join_users_live_stream", "alerts_stream_fresh_users"):
        assert JOBS[name](spark, scratch).count() == 0


def test_a_batch_joins_to_the_versions_of_earlier_batches(spark, scratch):
    # Made up: user 1 changes between the batches, user 2 is deleted, user 3 comes too late.
    batches = [
        ([(1, "old@example.test", at(0), 0), (2, "two@example.test", at(0), 1)], [(10, 1, at(1), "A")]),
        ([(1, "new@example.test", at(6), 2), (2, None, at(6), 3), (3, "three@example.test", at(9), 4)],
         [(11, 1, at(5), "A", 0, 1), (12, 1, at(6), "A", 0, 2), (12, 1, at(6), "A", 0, 2), (13, 2, at(7), "A", 0, 3),
          (14, 3, at(8), "A", 0, 4)]),
    ]
    for i in (0, 1, 1):  # the last one runs again, as after a failure
        users, transactions = user_table(spark, batches[i][0]), txn_table(spark, batches[i][1])
        topic = users.select(F.lit("users").alias("topic"), F.struct("*").alias("user")).unionByName(
            transactions.select(F.lit("transactions").alias("topic"), F.struct("*").alias("transaction")), allowMissingColumns=True)
        join_batch(spark, scratch, topic, i)
    found = read_batches(spark, f"{scratch}/joined").select("transaction_id", "email").collect()
    assert sorted(map(tuple, found)) == [(10, "old@example.test"), (11, "old@example.test"), (12, "new@example.test")]
