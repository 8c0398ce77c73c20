"""Alerts that go out while the service runs, from window state that expires.

Each micro-batch of the topics takes three steps:

1. ``accept`` upserts its users, drops its late transactions by the stream time of
   their own kafka partition, and appends the rest to a topic of events.
2. A second stream keeps each user's 15-minute windows in Spark's keyed state: the
   records of a window, and whether its countries differ. It passes on every record
   of a flagged window, once. Users share a key by their hash, as a key costs some
   calls however few records it has. A timer drops the state when the grace period
   is over in all partitions; whatever comes then is late.
3. Passed records of known users are appended to the alerts topic under the batch
   id; those of unknown users wait until the user turns up.

A batch that runs again after a failure adds nothing: its records are still in the
window state or late by then, and its alerts replace themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide import schemas
from eventide.config import GRACE_MICROS, WINDOW_MICROS
from eventide.functions.windows import window_start
from eventide.operators.alerts import with_alert_fields
from eventide.operators.lateness import late_flags
from eventide.session import materialize, work_dir
from eventide.streaming.common import path_exists, read_batches, read_stream, rocksdb_state, run_to_completion, write_batch
from eventide.streaming.users import current_users_of, upsert_users

# ``window`` is the window's start in microseconds, NO_WINDOW for a user change;
# ``progress`` is the stream time that all partitions have reached.
EVENT = (
    "user_id long, window long, kafka_partition int, kafka_offset long, "
    "transaction_id long, country string, progress timestamp"
)
NO_WINDOW = -(1 << 62)
FLAGGED = "user_id long, window long, kafka_partition int, kafka_offset long, transaction_id long"
ALERT = (
    "user_id long, kafka_partition int, kafka_offset long, transaction_id long, window_start timestamp, "
    "code long, message string, _batch long"
)
# State of many users, as one array a column: a state row costs far more than its values.
COUNTRIES = "user_id array<long>, country array<string>, flagged array<boolean>"
RECORDS = "user_id array<long>, kafka_partition array<int>, kafka_offset array<long>, transaction_id array<long>"

# Keys that the users of a window are dealt out over. The state of a running service depends on it.
USER_PARTS = 4


class WindowState(StatefulProcessor):
    """The records of a window of many users.

    Passes on the records of each user once two of them name different countries.
    """

    def __init__(self, lifetime_micros: int = WINDOW_MICROS + GRACE_MICROS):
        self.lifetime_ms = lifetime_micros // 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.countries = handle.getValueState("countries", COUNTRIES)
        self.records = handle.getListState("records", RECORDS)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        _, window = key
        if window == NO_WINDOW:
            return
        before, country, flagged = [], {}, set()
        if self.countries.exists():
            users, countries, flags = self.countries.get()
            country = dict(zip(users, countries))
            flagged = {user for user, flag in zip(users, flags) if flag}
            before = [record for columns in self.records.get() for record in zip(*columns)]
        else:
            self.handle.registerTimer(window // 1000 + self.lifetime_ms)
        seen, new, were_flagged = {record[1:3] for record in before}, [], set(flagged)
        for batch in rows:
            names = ("user_id", "kafka_partition", "kafka_offset", "transaction_id", "country")
            for user, partition, offset, transaction, named in zip(*(batch[name].tolist() for name in names)):
                if (partition, offset) in seen:
                    continue
                seen.add((partition, offset))
                new.append((user, partition, offset, transaction))
                first = country.setdefault(user, None)
                if isinstance(named, str):  # not null
                    if first is None:
                        country[user] = named
                    elif named != first:
                        flagged.add(user)
        if not new:
            return
        self.countries.update((list(country), list(country.values()), [user in flagged for user in country]))
        self.records.appendValue(tuple(map(list, zip(*new))))
        turned = flagged - were_flagged
        passed = [record for record in before if record[0] in turned] + [record for record in new if record[0] in flagged]
        if passed:
            frame = pd.DataFrame(passed, columns=["user_id", "kafka_partition", "kafka_offset", "transaction_id"])
            frame.insert(1, "window", window)
            yield frame

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.countries.clear()
        self.records.clear()
        return iter(())

    def close(self) -> None:
        pass


def _version(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/{batch_id:012d}"


def accept(spark: SparkSession, root: str, batch_id: int, transactions: DataFrame, users: DataFrame,
           grace_micros: int = GRACE_MICROS) -> None:
    """Upsert the batch's ``users`` and append its transactions that aren't late to the events."""
    upsert_users(spark, f"{root}/users", users, batch_id)
    before = _version(root, "stream_time", batch_id - 1)
    carried = spark.read.parquet(before) if path_exists(spark, before) else None
    flags = materialize(late_flags(transactions, grace_micros, initial=carried), "late-flags")
    times = flags.select("kafka_partition", "stream_time")
    times = times if carried is None else times.unionByName(carried)
    reached = _version(root, "stream_time", batch_id)
    times.groupBy("kafka_partition").agg(F.max("stream_time").alias("stream_time")).write.mode("overwrite").parquet(reached)
    progress = spark.read.parquet(reached).agg(F.min("stream_time")).first()[0]  # a row per partition
    on_time = flags.where(~F.col("late") & F.col("user_id").isNotNull()).select(
        "user_id", F.unix_micros(window_start("ts")).alias("window"), "kafka_partition", "kafka_offset",
        F.col("id").alias("transaction_id"), "country")
    # Zeros, as a null among them would turn the numbers of a whole Arrow batch into floats.
    none = (F.lit(0).cast(kind).alias(name) for name, kind in on_time.dtypes if name in ("kafka_partition", "kafka_offset", "transaction_id"))
    changed = users.where("user_id is not null").select("user_id", F.lit(NO_WINDOW).alias("window"), *none).distinct()
    events = on_time.unionByName(changed, allowMissingColumns=True)
    events = events.withColumn("progress", F.coalesce(F.lit(progress), F.timestamp_seconds(F.lit(0))))
    events.write.mode("overwrite").parquet(_version(root, "events", batch_id))


def publish(spark: SparkSession, root: str, as_alerts: Callable[[DataFrame], DataFrame] = with_alert_fields,
            lifetime_micros: int = WINDOW_MICROS + GRACE_MICROS) -> str:
    """Take the accepted events into the window state and append new alerts; returns the alerts topic."""
    topic = f"{root}/alerts"

    def append(flagged: DataFrame, batch_id: int) -> None:
        due = flagged.withColumn("window_start", F.timestamp_micros("window")).drop("window")
        due = materialize(due, "flagged-records")  # once: computing it changes the window state
        before = _version(root, "waiting", batch_id - 1)
        if path_exists(spark, before):
            due = due.unionByName(spark.read.parquet(before))
        known = current_users_of(spark, f"{root}/users").select("user_id", F.lit(True).alias("known"))
        marked = materialize(due.join(known, "user_id", "left"), "due-alerts")
        marked.where("known is null").drop("known").write.mode("overwrite").parquet(_version(root, "waiting", batch_id))
        write_batch(as_alerts(marked.where("known").drop("known")), topic, batch_id)

    # A row is dropped at the watermark, so that stays just behind the progress of the next batch.
    events = spark.readStream.schema(EVENT).parquet(f"{root}/events/*").withWatermark("progress", "1 millisecond")
    events = events.withColumn("part", F.pmod(F.hash("user_id"), F.lit(USER_PARTS)))
    windows = events.groupBy("part", "window").transformWithStateInPandas(
        WindowState(lifetime_micros), FLAGGED, "append", "eventTime")
    with rocksdb_state(spark):
        run_to_completion(windows, "window-state", f"{root}/_checkpoint_windows", append)
    return topic


def still_known(spark: SparkSession, root: str) -> DataFrame | None:
    """The alerts topic without the alerts of users deleted since, None if nothing was ever published."""
    alerts = read_batches(spark, f"{root}/alerts")
    users = current_users_of(spark, f"{root}/users").select("user_id")
    return None if alerts is None else alerts.join(users, "user_id", "left_semi")


def run_live_alerts(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Run the alert job on what both topics hold now; each micro-batch ends with its alerts published.

    Called again on the same ``root``, it goes on after the last batch.
    """
    transactions = read_stream(spark, data_dir, "txn_log", max_files_per_trigger)
    users = read_stream(spark, data_dir, "user_log", max_files_per_trigger)
    both = transactions.withColumn("is_user", F.lit(False)).unionByName(
        users.withColumn("is_user", F.lit(True)), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accept(spark, root, batch_id,
               batch.where(~F.col("is_user")).select(schemas.TXN_LOG.fieldNames()),
               batch.where("is_user").select(schemas.USER_LOG.fieldNames()))
        publish(spark, root)

    run_to_completion(both, "live-alerts", f"{root}/_checkpoint", handle)


def transaction_alerts_live(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerts that were published while both topics streamed in, with the batch that published each."""
    root = out_dir or work_dir(spark, "live-alerts")
    run_live_alerts(spark, data_dir, root)
    alerts = still_known(spark, root)
    return alerts if alerts is not None else spark.createDataFrame([], ALERT)
