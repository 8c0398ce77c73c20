"""Jobs over keyed JSON-line files: load, quarantine, export and the manual alert run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.alerts import alerts
from eventide.operators.tables import current_users
from eventide.session import materialize, work_dir
from eventide.sources import tables
from eventide.sources.json_lines import TRANSACTION_FIELDS, USER_FIELDS, format_keyed_line, parse_keyed_lines
from eventide.sources.sinks import append_topic, write_text

USERS_PREFIX = "users-"
TRANSACTIONS_PREFIX = "transactions-"


def _parsed(spark: SparkSession, data_dir: str, prefix: str, fields) -> DataFrame:
    lines = tables.json_lines(spark, data_dir).where(F.col("source_file").startswith(prefix))
    return parse_keyed_lines(lines, fields)


def load_users_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from ``users-`` files; unions unwrapped, bad lines left to the rejects."""
    d = _parsed(spark, data_dir, USERS_PREFIX, USER_FIELDS)
    return d.where(F.col("reason").isNull()).select("source_file", "line_no", "key", "id", "email", "phone_number")


def load_transactions_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions from ``transactions-`` files; unions unwrapped."""
    d = _parsed(spark, data_dir, TRANSACTIONS_PREFIX, TRANSACTION_FIELDS)
    return d.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "key", "id", "amount", "outgoing", "type", "country", "user_id")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that the two loaders do not load, with its first failing reason.

    Lines of files that are neither users nor transactions are never loaded.
    """
    is_users = F.col("source_file").startswith(USERS_PREFIX)
    users = parse_keyed_lines(lines.where(is_users), USER_FIELDS)
    txns = parse_keyed_lines(lines.where(~is_users), TRANSACTION_FIELDS)
    other = ~F.col("source_file").startswith(TRANSACTIONS_PREFIX)
    txns = txns.withColumn("reason", F.when(other & F.col("reason").isNull(), F.lit("schema_mismatch"))
                           .otherwise(F.col("reason")))
    cols = ["source_file", "line_no", "reason", "line"]
    return users.select(*cols).unionByName(txns.select(*cols)).where(F.col("reason").isNotNull())


def json_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rejected lines, written with their text to a quarantine folder."""
    target = out_dir or work_dir(spark, "json-line-quarantine")
    rejected_lines(tables.json_lines(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target).select("source_file", "line_no", "reason")


def export_users_json_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current users table as ``<id>:{json}`` lines the users loader reads back unchanged."""
    users = current_users(tables.user_log(spark, data_dir))
    line = format_keyed_line(F.col("user_id"), [
        ("id", F.col("user_id"), "long"), ("email", F.col("email"), "?string"),
        ("phoneNumber", F.col("phone_number"), "?string")])
    out = materialize(users.select("user_id", line.alias("line")), "user-lines")
    target = out_dir or work_dir(spark, "users-lines")
    write_text(out, target)
    return out


def alert_lines(rows: DataFrame) -> DataFrame:
    """Alert rows as ``<user id>:{"userId":..,"transactionId":..,"code":..,"message":..}``."""
    line = format_keyed_line(F.col("user_id"), [
        ("userId", F.col("user_id"), "long"), ("transactionId", F.col("transaction_id"), "long"),
        ("code", F.col("code"), "long"), ("message", F.col("message"), "string")])
    return rows.select(F.col("kafka_partition").alias("source_partition"),
                       F.col("kafka_offset").alias("source_offset"), line.alias("line"))


def export_alerts_json_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump the alerts as text lines of a long key, a colon and the alert as JSON."""
    rows = alerts(tables.txn_log(spark, data_dir), tables.user_log(spark, data_dir))
    out = materialize(alert_lines(rows), "alert-lines")
    target = out_dir or work_dir(spark, "alert-lines")
    write_text(out, target)
    return out


def semi_manual_alert_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The manual route: load users and transactions from key:{json} files, publish, alert, export lines.

    Users of all files are published first, in order of file name and line, so
    that a user's last line wins. All transactions take the run's publish time as
    record time and thus share a window. A record's offset is its file's number
    and its line, so no two records have the same.
    """
    work = out_dir or work_dir(spark, "manual-run")
    user_lines = tables.user_lines(spark, data_dir).select("source_file", "line_no", "line").unionByName(
        tables.json_lines(spark, data_dir).where(F.col("source_file").startswith(USERS_PREFIX))
        .select("source_file", "line_no", "line"))
    parsed = parse_keyed_lines(user_lines, USER_FIELDS)
    parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line").write.mode(
        "overwrite").parquet(f"{work}/quarantine/users")
    transactions = _parsed(spark, data_dir, TRANSACTIONS_PREFIX, TRANSACTION_FIELDS)
    transactions.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line").write.mode(
        "overwrite").parquet(f"{work}/quarantine/transactions")

    def published(rows: DataFrame) -> DataFrame:
        # One row per file name: as small as a folder listing.
        files = rows.select("source_file").distinct().withColumn(
            "file_no", F.row_number().over(Window.orderBy("source_file")).cast("long"))
        return rows.where(F.col("reason").isNull()).join(files, "source_file").withColumns({
            "ts": F.lit(published_at), "kafka_partition": F.lit(0),
            "kafka_offset": F.shiftleft("file_no", 32) + F.col("line_no")})

    published_at = dt.datetime.now(dt.timezone.utc)
    append_topic(published(parsed).select(
        F.col("id").alias("user_id"), F.struct("id", "email", "phone_number").alias("profile"),
        "ts", "kafka_partition", "kafka_offset"), f"{work}/users_rekeyed")
    append_topic(published(transactions).select(
        "id", "amount", "outgoing", "type", "country", "user_id", "ts", "kafka_partition", "kafka_offset",
        "source_file", "line_no"), f"{work}/transactions")
    topic = spark.read.parquet(f"{work}/transactions")
    rows = alerts(topic, spark.read.parquet(f"{work}/users_rekeyed"))
    lines = alert_lines(rows).select(F.col("source_offset").alias("kafka_offset"), "line")
    out = rows.select("kafka_offset", "user_id", "transaction_id").join(lines, "kafka_offset").join(
        topic.select("kafka_offset", "source_file", "line_no"), "kafka_offset").select(
        "source_file", "line_no", "user_id", "transaction_id", "line")
    out.write.parquet(f"{work}/alerts")
    written = spark.read.schema(out.schema).parquet(f"{work}/alerts")
    write_text(written, f"{work}/alert-lines")
    return written
