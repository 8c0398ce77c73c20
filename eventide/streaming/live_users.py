"""Transactions joined, as they stream, to the version of their user current at their time.

Both topics are one stream. Each micro-batch joins its transactions to its own user
changes and to the latest version of each user from the batches before, by time: a
change counts for a transaction of the same instant. The latest versions are kept as
a table, to which a batch appends those it changed under its id, so a batch that runs
again replaces its own rows. When batches come in time order, the result equals the
as-of join over the whole topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.records import RECORD_ID
from eventide.operators.tables import asof_join, asof_versions, latest_by_key
from eventide.session import work_dir
from eventide.streaming.alerts import envelope_schema, publish_slices
from eventide.streaming.common import read_batches, run_to_completion, write_batch

JOINED = (
    "kafka_partition int, kafka_offset long, transaction_id long, user_id long, "
    "email string, phone_number string, version_ts timestamp"
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """The last version of each user by time, then offset; deletes included."""
    row = F.struct("ts", "kafka_offset", "profile")
    return latest_by_key(versions.withColumn("_version", row), "user_id", ["_version"], "_version").select(
        "user_id", "_version.*")


def joined_to_users(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """The ``transactions``, once each, with the one of the user ``versions`` current at their time.

    Transactions without a user id, of unknown or of deleted users drop out.
    """
    rows = transactions.where("user_id is not null").select(
        *RECORD_ID, F.coalesce("id", F.lit(0)).alias("transaction_id"), "user_id", "ts")
    found = asof_join(rows, versions).where("version.profile is not null")
    # Already dealt out by user and time bucket, so copies meet without another shuffle.
    return found.dropDuplicates(["user_id", "_b", *RECORD_ID]).select(
        *RECORD_ID, "transaction_id", "user_id", "version.profile.email", "version.profile.phone_number",
        F.col("version.ts").alias("version_ts"))


def join_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Join one micro-batch of both topics and append the user versions that it brought."""
    table = f"{root}/versions"
    changes = asof_versions(batch.where("topic = 'users'").select("user.*"))
    known = read_batches(spark, table, before=batch_id)
    versions = changes if known is None else changes.unionByName(latest_versions(known))
    transactions = batch.where("topic = 'transactions'").select("transaction.*")
    write_batch(joined_to_users(transactions, versions), f"{root}/joined", batch_id)
    write_batch(latest_versions(changes), table, batch_id)


def join_users_live_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, slices: int = 6) -> DataFrame:
    """Replay both topics slice by slice of time and join each slice as it arrives."""
    root = out_dir or work_dir(spark, "join-live-users")
    files = spark.sparkContext.defaultParallelism
    for _ in publish_slices(spark, data_dir, f"{root}/topic", slices, files):
        topic = spark.readStream.schema(envelope_schema()).parquet(f"{root}/topic/slice-*")
        run_to_completion(topic, "join-live-users", f"{root}/_checkpoint",
                          lambda batch, batch_id: join_batch(spark, root, batch, batch_id))
    joined = read_batches(spark, f"{root}/joined")
    return joined if joined is not None else spark.createDataFrame([], f"{JOINED}, _batch long")
