"""Users table jobs over the users changelog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.records import RECORD_ID
from eventide.operators.tables import asof_join, asof_versions, current_users, users_snapshot
from eventide.sources import tables
from eventide.session import join_small, spread_keys, tasks_for


def users_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current users table: latest record per user by offset, tombstones delete."""
    return current_users(tables.user_log(spark, data_dir))


def users_snapshot_at(spark: SparkSession, data_dir: str,
                      at: dt.datetime = dt.datetime(2026, 3, 15, 0, 0, 0)) -> DataFrame:
    """The users table as it stood at record time ``at`` (UTC)."""
    return users_snapshot(tables.user_log(spark, data_dir), at)


def join_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction looked up in the current users table; unknown users drop out."""
    txn = tables.txn_log(spark, data_dir).where(F.col("user_id").isNotNull())
    users = current_users(tables.user_log(spark, data_dir))
    records = txn.select("kafka_partition", "kafka_offset", F.col("id").alias("transaction_id"), "user_id")
    dealt, users = spread_keys(records, users, "user_id", "kafka_offset")
    # Copies go before the users' texts come in, in the partitioning of the join.
    key = ["user_id", "_part"]
    once = dealt.repartition(tasks_for(spark, txn.count()), *key).dropDuplicates([*key, *RECORD_ID])
    return join_small(once, users, key, "inner").select(
        "kafka_partition", "kafka_offset", "transaction_id", "user_id", "email", "phone_number")


def join_users_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction joined to the user version current at its time."""
    txn = tables.txn_log(spark, data_dir).where(F.col("user_id").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.col("id").alias("transaction_id"), "user_id", "ts")
    looked_up = asof_join(txn, asof_versions(tables.user_log(spark, data_dir)))
    # Copies of a record share user and bucket, so this stays within the
    # partitioning of the lookup.
    once = looked_up.dropDuplicates(["user_id", "_b", "kafka_partition", "kafka_offset"])
    return once.where(F.col("version.profile").isNotNull()).select(
        "kafka_partition", "kafka_offset", "transaction_id", "user_id",
        F.col("version.profile.email").alias("email"),
        F.col("version.profile.phone_number").alias("phone_number"),
        F.col("version.ts").alias("version_ts"))
