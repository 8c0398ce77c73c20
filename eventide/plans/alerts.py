"""Alert jobs over the landed transactions and users changelog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import GRACE_MICROS
from eventide.operators import alerts as A
from eventide.operators import rule_review
from eventide.operators import windows as W
from eventide.operators.lateness import late_flags
from eventide.operators.records import keyed_transactions, records_once
from eventide.operators.tables import current_users
from eventide.operators.window_edges import edge_misses
from eventide.session import join_small, work_dir
from eventide.sources import tables
from eventide.functions.windows import shift


def _inputs(spark: SparkSession, data_dir: str):
    return tables.txn_log(spark, data_dir), tables.user_log(spark, data_dir)


def transaction_alerts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Alert every transaction of a known user whose 15-minute window names two or more countries.

    The alerts are written to a new table keyed by ``user_id`` and read back.
    Its files are sorted by that key, so that a look-up of a user skips most of
    them; a user with many alerts stays spread over several files.
    """
    txn, users = _inputs(spark, data_dir)
    rows = A.alerts(txn, users)
    target = table_dir or work_dir(spark, "alerts")
    rows.sortWithinPartitions("user_id").write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def alerts_with_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the current email and phone number of the alerted user."""
    txn, users = _inputs(spark, data_dir)
    return A.alerts_with_contacts(txn, users)


def alert_update_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert the update-style service emits, re-alerting a window on each update."""
    txn, users = _inputs(spark, data_dir)
    return A.update_emissions(txn, users)


def alert_emissions_asof_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-style emissions with the user looked up at each emission."""
    txn, users = _inputs(spark, data_dir)
    return A.update_emissions_asof(txn, users)


def flagged_window_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of flagged windows under the user key, before any user lookup."""
    txn = tables.txn_log(spark, data_dir)
    rows = A.flagged_records(keyed_transactions(txn))
    return rows.select("kafka_partition", "kafka_offset", "user_id", "transaction_id", "country", "window_start")


def multi_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged (user, window) groups with their size and distinct countries."""
    return W.multi_country(keyed_transactions(tables.txn_log(spark, data_dir)))


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's 15-minute tumbling window."""
    keyed = keyed_transactions(tables.txn_log(spark, data_dir), with_null_users=True)
    return records_once(keyed).select(
        "kafka_partition", "kafka_offset", "user_id", "window_start",
        shift("window_start", 15 * 60 * 1_000_000).alias("window_end"))


def user_window_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's records per window as an ordered list, repeats kept."""
    return W.window_lists(keyed_transactions(tables.txn_log(spark, data_dir)))


def windows_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window lists that still hold a country once null countries are removed."""
    return W.countries_of_lists(user_window_lists(spark, data_dir))


def transactions_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and windows per user key; null keys form no group."""
    return W.per_user_counts(keyed_transactions(tables.txn_log(spark, data_dir)))


def window_state_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of records per (user, window): the size of the aggregation state."""
    return W.group_size_quantiles(keyed_transactions(tables.txn_log(spark, data_dir)))


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids seen in more than one row: re-sent records and double reads."""
    txn = tables.txn_log(spark, data_dir)
    # Rows of one record share (partition, offset); count records per id
    # after collapsing rows per (id, partition, offset) - a partial aggregate.
    per_record = txn.groupBy("id", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    return (
        per_record.groupBy("id")
        .agg(F.sum("_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
             F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"))
        .where(F.col("n_rows") > 1)
        .select(F.col("id").alias("transaction_id"), "n_rows", "n_records", "first_ts", "last_ts")
    )


def late_transactions(spark: SparkSession, data_dir: str, grace_micros: int = GRACE_MICROS) -> DataFrame:
    """Records a windowed stream drops as late under the default grace period."""
    txn = tables.txn_log(spark, data_dir).select(
        "kafka_partition", "kafka_offset", F.col("id").alias("transaction_id"), "user_id", "ts")
    flags = late_flags(txn, grace_micros)
    return flags.where("late").select(
        "kafka_partition", "kafka_offset", "transaction_id", "user_id", "ts", "window_end", "stream_time")


def alerts_dropping_late(txn: DataFrame, user_log: DataFrame, grace_micros: int = GRACE_MICROS,
                         flags: DataFrame | None = None) -> DataFrame:
    """Final alerts when late records are dropped before grouping, as a stream does."""
    flags = flags if flags is not None else late_flags(txn, grace_micros)
    kept = flags.where(~F.col("late")).drop("late", "window_end", "stream_time")
    return A.alerts(kept, user_log)


def late_alert_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the batch job that a stream dropping late records never raises.

    One pass: each window gets two flags in one aggregation, over all its
    records and over its records that are not late. An alerted record is lost
    when it is late itself or its window is flagged only with a late record.
    """
    from eventide.operators.windows import GROUP

    txn, users = _inputs(spark, data_dir)
    keyed = keyed_transactions(late_flags(txn), extra=("late",))
    on_time = F.when(~F.col("late"), F.col("country"))
    windows = (keyed.groupBy(*GROUP)
               .agg(F.min("country").alias("_lo"), F.max("country").alias("_hi"),
                    F.min(on_time).alias("_klo"), F.max(on_time).alias("_khi"))
               .where(F.col("_lo") != F.col("_hi"))
               .select(*GROUP, F.coalesce(F.col("_klo") != F.col("_khi"), F.lit(False)).alias("_kept"))
               .join(current_users(users).select("user_id"), "user_id", "left_semi"))
    rows = join_small(keyed, windows, GROUP, "inner")
    return rows.where(F.col("late") | ~F.col("_kept")).select(
        "kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start", "late")


def capture_first_slice(spark: SparkSession, data_dir: str, slice_micros: int = 24 * 3600 * 1_000_000) -> DataFrame:
    """Records of the transactions output from its first time slice (default one day)."""
    from eventide.sources.topics import first_slice

    return first_slice(tables.txn_log(spark, data_dir), slice_micros).select(
        "kafka_partition", "kafka_offset", F.col("user_id").alias("key"),
        F.col("id").alias("transaction_id"), "ts")


def transaction_alerts_backfill(spark: SparkSession, data_dir: str,
                                first_day: dt.date = dt.date(2026, 3, 5),
                                last_day: dt.date = dt.date(2026, 3, 11),
                                table_dir: str | None = None) -> DataFrame:
    """Recompute the alerts of a range of days and replace those day partitions.

    The alerts of the range are computed over the whole input (windows keep all
    their records, users come from the whole changelog), then written with
    dynamic partition overwrite by ``window_date``: only the days in range are
    replaced, so a rerun or a run after an interrupted one leaves the same
    table. Returns the rows of the range as read back from the table.
    """
    from eventide.sources.sinks import overwrite_partitions

    txn, users = _inputs(spark, data_dir)
    # A window lies inside one UTC day, so only records of the range's days can
    # belong to its windows: the time filter reaches the scan.
    start = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    txn = txn.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    rows = A.alerts(txn, users).withColumn("window_date", F.to_date("window_start"))
    in_range = rows.where(F.col("window_date").between(F.lit(first_day), F.lit(last_day)))
    target = table_dir or work_dir(spark, "alerts-by-day")
    # One empty row a day, so that days without alerts are replaced as well.
    days = spark.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("window_date"))
    overwrite_partitions(in_range.unionByName(days, allowMissingColumns=True), target, ["window_date"])
    written = spark.read.parquet(target)
    in_range = F.col("window_date").between(F.lit(first_day), F.lit(last_day))
    return written.where(in_range & F.col("kafka_offset").isNotNull()).select(
        "window_date", "kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start",
        "code", "message")


def alerts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted user: alerts, flagged windows and the first and last flagged window.

    A partial aggregate over the alerts, for the team that contacts customers.
    """
    txn, users = _inputs(spark, data_dir)
    rows = A.alerts(txn, users)
    per_window = rows.groupBy("user_id", "window_start").agg(F.count(F.lit(1)).alias("n"))
    return per_window.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_alerts"), F.count(F.lit(1)).alias("n_windows"),
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"))


def alert_rule_backtest(spark: SparkSession, data_dir: str, window_minutes: tuple[int, ...] = (5, 15, 30, 60),
                        min_countries: tuple[int, ...] = (2, 3)) -> DataFrame:
    """What other window lengths and country counts would have alerted, before the rule is changed."""
    return rule_review.backtest(*_inputs(spark, data_dir), window_minutes, min_countries)


def spelling_only_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """False alarms: alerted windows whose countries differ in nothing but their spelling."""
    return rule_review.spelling_only(*_inputs(spark, data_dir))


def window_edge_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in different countries within 15 minutes that raise no alert."""
    return edge_misses(*_inputs(spark, data_dir))
