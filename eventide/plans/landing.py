"""Landing jobs: typed tables with explicit schemas and quarantine tables for rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import conform
from eventide.operators.records import records_once
from eventide.operators.tables import without_deleted_users
from eventide.session import work_dir
from eventide.sources import tables


def _landed(rows: DataFrame, out: str) -> DataFrame:
    """Write ``rows`` once: conforming ones to ``status=accepted``, the others to ``status=quarantined``.

    Returns both tables read back, with ``reason`` null for accepted rows.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    rows.withColumn("status", status).write.partitionBy("status").parquet(out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)


def conform_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit landed transactions to the Transaction record; accepted and quarantined rows."""
    rows = conform.conform_transactions(records_once(tables.txn_log(spark, data_dir)))
    return _landed(rows, out_dir or work_dir(spark, "conformed-transactions"))


def conform_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the landed users changelog to the User record; accepted (deletes too) and quarantined rows."""
    rows = conform.conform_users(records_once(tables.user_log(spark, data_dir)))
    return _landed(rows, out_dir or work_dir(spark, "conformed-users"))


def conform_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit alerts written by testers to the Alert record, so that only possible ones are expected."""
    rows = conform.conform_alerts(tables.alert_checks(spark, data_dir))
    return _landed(rows, out_dir or work_dir(spark, "conformed-alerts"))


def erase_deleted_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the users changelog anew without what deleted users had before their last delete.

    The new table, ``<out>/user_log.parquet``, has the columns of the old one
    and is complete once its ``_SUCCESS`` file is there, so a job that breaks
    off leaves the old table in force. Pointing readers to the new folder and
    dropping the old one is up to the table's owner.
    """
    out = out_dir or work_dir(spark, "users-erased")
    without_deleted_users(records_once(tables.user_log(spark, data_dir))).write.parquet(f"{out}/user_log.parquet")
    return tables.user_log(spark, out).select(
        "kafka_partition", "kafka_offset", "ts", "user_id", F.col("profile").isNull().alias("is_delete"),
        "profile.email", "profile.phone_number")
