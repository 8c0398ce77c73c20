"""The alert job on streams and increments.

State lives in folders under one root, every write keyed by the batch or
increment id so a re-run replaces its own output:

* ``accepted``: accepted transaction records, partitioned by window date;
* ``ids``: ids of every record seen, to recognise replays;
* ``stream_time``: greatest record time per kafka partition, for late drops;
* ``users``: the users table, as versions (see ``streaming.users``);
* ``windows``: per batch, min and max country of each window it touched;
* ``candidates``: records of flagged windows, appended once each;
* ``emitted``: update-style emissions, one folder per batch.

A window's flag only ever turns on (min and max merge across batches), and a
record belongs to one window, so the candidates are append-only: a batch adds
every stored record of a window it flags and the new records of windows
flagged before. The alerts table is the candidates of users in the current
users table, which makes it equal to the batch job over all input after any
sequence of batches, while a batch reads only the state of the windows it
touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.config import GRACE_MICROS
from eventide.functions.windows import window_start
from eventide.operators.alerts import with_alert_fields
from eventide.operators.lateness import late_flags, with_stream_time
from eventide.operators.records import keyed_transactions
from eventide.operators.windows import GROUP
from eventide.session import materialize, times_as_numbers, work_dir
from eventide.streaming.common import (BATCH, not_seen_before, path_exists, read_batches, read_partitions, read_stream,
                                       run_to_completion, unseen, write_batch)
from eventide.streaming.users import current_users_of, run_users_table, upsert_users

# Transaction batches of the two-phase run are numbered after every users batch.
TXN_BATCH_BASE = 1 << 40

ALERT_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start", "code", "message"]
EMITTED = ("kafka_partition int, kafka_offset bigint, user_id bigint, transaction_id bigint, "
           "window_start timestamp, code bigint, message string, _batch bigint")
# With the time up to which the users table was known when the alert went out.
EMITTED_AT = EMITTED.replace("_batch", "users_at timestamp, _batch")
_TXN_COLUMNS = [f.name for f in schemas.TXN_LOG.fields]


class AlertState:
    """Folders of one alert job's state."""

    def __init__(self, root: str):
        self.root = root
        self.accepted = f"{root}/accepted"
        self.ids = f"{root}/ids"
        self.stream_time = f"{root}/stream_time"
        self.users = f"{root}/users"
        self.windows = f"{root}/windows"
        self.candidates = f"{root}/candidates"
        self.emitted = f"{root}/emitted"
        self.done = f"{root}/done"


def _dates(df: DataFrame) -> list[dt.date]:
    """Distinct window dates of ``df``: at most one per day of data."""
    return [r[0] for r in df.select("window_date").distinct().collect() if r[0] is not None]


def apply_batch(spark: SparkSession, state: AlertState, batch_id: int,
                txn: DataFrame | None = None, user_changes: DataFrame | None = None,
                drop_late: bool = False, emit: bool = False, grace_micros: int = GRACE_MICROS,
                users_at: int | None = None) -> None:
    """Apply one batch of user changes and transactions to the alert state.

    User changes go to the users table; since alerts are read as candidates
    joined with the current users, a user created or deleted later changes
    the alerts without rewriting them. New transactions are de-duplicated,
    optionally late-filtered, stored, and summarised per window as partial
    min/max countries. Only windows the batch touches are re-examined: a
    window flagged by this batch adds all its stored records as candidates,
    a window flagged earlier adds only the batch's new records. Emissions carry
    ``users_at`` (microseconds), if given.
    """
    if user_changes is not None:
        upsert_users(spark, state.users, user_changes, batch_id)
    if txn is None:
        return
    txn = txn.select(*_TXN_COLUMNS)
    # Written, not cached: Spark gives up a cached table as soon as a folder that it was
    # read from, such as the ids, is written to, and would compute the records again.
    if drop_late:
        carried = read_batches(spark, state.stream_time, before=batch_id)
        fresh = not_seen_before(spark, txn, state.ids, batch_id)
        seen = materialize(late_flags(fresh, grace_micros, initial=carried.drop(BATCH) if carried is not None else None),
                           "late-flags")
        times = seen.groupBy("kafka_partition").agg(F.max("stream_time").alias("stream_time"))
        write_batch(times, state.stream_time, batch_id)
        kept = seen.where(~F.col("late")).select(*_TXN_COLUMNS)
    else:
        kept = seen = materialize(unseen(spark, txn, state.ids, batch_id), "new-records")
    kept = kept.withColumn("window_date", F.to_date(window_start("ts")))
    write_batch(kept, state.accepted, batch_id, partition_by=("window_date",))
    write_batch(seen.select("kafka_partition", "kafka_offset"), state.ids, batch_id)
    new = keyed_transactions(kept).withColumn("window_date", F.to_date("window_start"))
    partial = materialize(
        new.groupBy(*GROUP, "window_date").agg(F.min("country").alias("lo"), F.max("country").alias("hi")),
        "window-partials")
    write_batch(partial, state.windows, batch_id, partition_by=("window_date",))
    dates = _dates(partial)
    if dates:
        _update_candidates(spark, state, batch_id, new, partial, dates, emit, users_at)


def _update_candidates(spark: SparkSession, state: AlertState, batch_id: int, new: DataFrame,
                       partial: DataFrame, dates: list[dt.date], emit: bool, users_at: int | None) -> None:
    """Re-examine the windows the batch touched and append their new alert candidates."""
    history = (read_partitions(spark, state.windows, "window_date", dates)
               .where(F.col(BATCH) <= batch_id)
               .join(partial.select(*GROUP), GROUP, "left_semi"))
    earlier = F.col(BATCH) < batch_id
    summary = (history.groupBy(*GROUP)
               .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                    F.min(F.when(earlier, F.col("lo"))).alias("lo_before"),
                    F.max(F.when(earlier, F.col("hi"))).alias("hi_before"))
               .where(F.col("lo") != F.col("hi"))
               .withColumn("was_flagged", F.coalesce(F.col("lo_before") != F.col("hi_before"), F.lit(False)))
               .select(*GROUP, "was_flagged"))
    summary = materialize(summary, "flagged-windows")
    in_dates = read_partitions(spark, state.accepted, "window_date", dates).where(F.col(BATCH) <= batch_id)
    before = keyed_transactions(in_dates.where(F.col(BATCH) < batch_id))
    newly = summary.where(~F.col("was_flagged")).select(*GROUP)
    earlier_rows = before.join(newly, GROUP, "left_semi")
    new_rows = new.join(summary.select(*GROUP), GROUP, "left_semi")
    cols = ["kafka_partition", "kafka_offset", "user_id", "transaction_id", "window_start"]
    candidates = (earlier_rows.select(*cols).unionByName(new_rows.select(*cols))
                  .withColumn("window_date", F.to_date("window_start")))
    write_batch(candidates, state.candidates, batch_id, partition_by=("window_date",))

    if emit:
        users = current_users_of(spark, state.users).select("user_id")
        stored = keyed_transactions(in_dates)
        changed = stored.join(summary.select(*GROUP), GROUP, "left_semi").join(users, "user_id", "left_semi")
        emitted = with_alert_fields(changed).select(*ALERT_COLUMNS)
        if users_at is not None:
            emitted = emitted.withColumn("users_at", F.timestamp_micros(F.lit(users_at)))
        write_batch(emitted, state.emitted, batch_id)


def read_alerts(spark: SparkSession, state: AlertState) -> DataFrame:
    """The current alerts table: alert candidates of users in the current users table."""
    candidates = read_batches(spark, state.candidates)
    if candidates is None:
        return spark.createDataFrame([], "kafka_partition int, kafka_offset bigint, user_id bigint, "
                                         "transaction_id bigint, window_start timestamp, code bigint, message string")
    users = current_users_of(spark, state.users).select("user_id")
    return with_alert_fields(candidates.join(users, "user_id", "left_semi")).select(*ALERT_COLUMNS)


# ----------------------------------------------------------------------------- streams


def run_alert_stream(spark: SparkSession, data_dir: str, root: str, drop_late: bool = True,
                     emit: bool = False, max_files_per_trigger: int | None = None) -> AlertState:
    """Users stream to completion, then the transactions stream, both resumable.

    Users are read first so each alert sees its user's table state; later
    user changes re-evaluate the affected dates.
    """
    state = AlertState(root)

    def handle_users(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, state, batch_id, user_changes=batch)

    def handle_txn(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, state, TXN_BATCH_BASE + batch_id, txn=batch, drop_late=drop_late, emit=emit)

    run_to_completion(read_stream(spark, data_dir, "user_log", max_files_per_trigger), "alerts-users",
                      f"{root}/_checkpoint_users", handle_users)
    run_to_completion(read_stream(spark, data_dir, "txn_log", max_files_per_trigger), "alerts-transactions",
                      f"{root}/_checkpoint_txn", handle_txn)
    return state


def transaction_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming alert job with late records dropped; returns the final alerts table."""
    state = run_alert_stream(spark, data_dir, out_dir or work_dir(spark, "alerts-stream"), drop_late=True)
    return read_alerts(spark, state).distinct()


def run_native_update_stream(spark: SparkSession, data_dir: str, root: str,
                             max_files_per_trigger: int | None = None) -> str:
    """The update-style alert stream on Spark's own window state; returns the emissions folder.

    Transactions are grouped per (15-minute window, user) in update mode:
    Spark keeps each window's country bounds and record ids in its state
    store and drops a window's state once the watermark (the grace period
    behind the greatest record time seen) passes its end; later records of
    it are dropped as late. Every micro-batch emits the windows that changed
    and are flagged: all their records so far, alerted again, each once,
    for users in the users table as it stands at that batch.
    """
    from eventide.config import GRACE, WINDOW

    users_table = run_users_table(spark, data_dir, root, max_files_per_trigger)
    emitted_path = f"{root}/emitted"
    txn = read_stream(spark, data_dir, "txn_log", max_files_per_trigger).where(F.col("user_id").isNotNull())
    windows = (
        txn.withWatermark("ts", GRACE)
        .groupBy(F.window("ts", WINDOW).alias("window"), "user_id")
        .agg(F.min("country").alias("_lo"), F.max("country").alias("_hi"),
             F.collect_list(F.struct("kafka_partition", "kafka_offset", F.col("id").alias("transaction_id")))
             .alias("_records"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        users = current_users_of(spark, users_table).select("user_id")
        flagged = batch.where(F.col("_lo") != F.col("_hi")).join(users, "user_id", "left_semi")
        rows = flagged.select("user_id", F.col("window.start").alias("window_start"),
                              F.explode("_records").alias("_r")).select(
            "_r.kafka_partition", "_r.kafka_offset", "user_id", "_r.transaction_id", "window_start")
        once = rows.dropDuplicates(["kafka_partition", "kafka_offset"])
        write_batch(with_alert_fields(once).select(*ALERT_COLUMNS), emitted_path, batch_id)

    query = (windows.writeStream.queryName("alerts-update")
             .outputMode("update")
             .option("checkpointLocation", f"{root}/_checkpoint_update")
             .foreachBatch(emit)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return emitted_path


def transaction_alerts_update_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The update-style alert stream; returns every emission with its batch id."""
    root = out_dir or work_dir(spark, "alerts-update-stream")
    emitted = read_batches(spark, run_native_update_stream(spark, data_dir, root))
    return emitted if emitted is not None else spark.createDataFrame([], EMITTED)


# ----------------------------------------------------------------------------- increments


def offset_increments(df: DataFrame, n: int) -> list[DataFrame]:
    """Split a topic table into ``n`` increments by kafka_offset ranges, in offset order."""
    top = df.agg(F.max("kafka_offset")).collect()[0][0]
    if top is None:
        return [df] + [df.limit(0)] * (n - 1)
    step = top // n + 1
    return [df.where((F.col("kafka_offset") >= i * step) & (F.col("kafka_offset") < (i + 1) * step)) for i in range(n)]


def apply_increments(spark: SparkSession, root: str, increments: list[tuple[DataFrame | None, DataFrame | None]]
                     ) -> AlertState:
    """Apply (transactions, user changes) increments in order, skipping those already done."""
    state = AlertState(root)
    for i, (txn, users) in enumerate(increments):
        marker = f"{state.done}/increment={i}"
        if path_exists(spark, marker):
            continue
        apply_batch(spark, state, i, txn=txn, user_changes=users)
        done = spark.range(i, i + 1, numPartitions=1).select(F.col("id").cast("int").alias("increment"))
        done.write.mode("overwrite").parquet(marker)
    return state


def alerts_incremental_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              increments: int = 4) -> DataFrame:
    """Maintain the alerts table by merging offset-ordered increments of both topics."""
    from eventide.sources import tables

    txn = tables.txn_log(spark, data_dir)
    users = tables.user_log(spark, data_dir)
    parts = list(zip(offset_increments(txn, increments), offset_increments(users, increments)))
    state = apply_increments(spark, out_dir or work_dir(spark, "alerts-increments"), parts)
    return read_alerts(spark, state)


# ----------------------------------------------------------------------------- live users


def arrived_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions with the stream time at which each arrived, as a written table."""
    from eventide.sources import tables

    return materialize(with_stream_time(tables.txn_log(spark, data_dir)), "arrivals")


def publish_slices(spark: SparkSession, data_dir: str, topic_dir: str, slices: int, files: int,
                   arrivals: DataFrame | None = None) -> Iterator[int]:
    """Publish both topics into one envelope topic, slice by record-time slice, in time order.

    Each slice is a folder written by up to ``files`` tasks, one after another,
    so the file source sees the slices in order; each is yielded once it is there. Slices that an earlier run
    completed are left alone; one that it broke off is written again, and
    records that are then there twice count once. With ``arrivals``, transactions
    come when their kafka partition had reached their offset, so late ones stay late.
    """
    from eventide.sources import tables

    txn = arrivals if arrivals is not None else tables.txn_log(spark, data_dir)
    users = tables.user_log(spark, data_dir)
    arrival = F.col("stream_time" if arrivals is not None else "ts")
    envelope = (
        txn.select(arrival.alias("_arrival"), F.lit("transactions").alias("topic"), "ts", "kafka_partition", "kafka_offset",
                   F.struct(*_TXN_COLUMNS).alias("transaction"),
                   F.lit(None).cast(schemas.USER_LOG).alias("user"))
        .unionByName(users.select(F.col("ts").alias("_arrival"), F.lit("users").alias("topic"), "ts", "kafka_partition", "kafka_offset",
                                  F.lit(None).cast(schemas.TXN_LOG).alias("transaction"),
                                  F.struct(*[f.name for f in schemas.USER_LOG.fields]).alias("user")))
    )
    bounds = txn.agg(F.min("ts"), F.max("ts")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return
    step = (hi - lo) / slices
    edges = [lo + step * i for i in range(1, slices)]
    for i in range(slices):
        slice_dir = f"{topic_dir}/slice-{i}"
        if path_exists(spark, f"{slice_dir}/_SUCCESS"):
            yield i
            continue
        cond = F.lit(True)
        if i > 0:
            cond = cond & (F.col("_arrival") >= F.lit(edges[i - 1]))
        if i < slices - 1:
            cond = cond & (F.col("_arrival") < F.lit(edges[i]))
        with times_as_numbers(spark):
            envelope.where(cond).drop("_arrival").repartition(files).write.mode("append").parquet(slice_dir)
        yield i


def envelope_schema():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
        T.StructField("transaction", schemas.TXN_LOG), T.StructField("user", schemas.USER_LOG),
    ])


def run_live_users(spark: SparkSession, data_dir: str, root: str, slices: int,
                   files_per_slice: int | None = None, arrivals: DataFrame | None = None) -> AlertState:
    """Replay both topics slice by slice of time; users change while alerts run.

    Each slice is one micro-batch, users applied first, so an emission sees the
    users table as it stands at that point of the replay. Late transactions are
    dropped. Called again on the same ``root``, it goes on after the last slice.
    ``arrivals`` are the ``arrived_transactions``, if the caller has them already.
    """
    state = AlertState(root)
    topic_dir = f"{root}/_published"
    files = files_per_slice or max(1, spark.sparkContext.defaultParallelism)
    arrivals = arrivals if arrivals is not None else arrived_transactions(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        users_at = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        users = batch.where(F.col("topic") == "users").select("user.*")
        txn = batch.where(F.col("topic") == "transactions").select("transaction.*")
        apply_batch(spark, state, batch_id, txn=txn, user_changes=users, drop_late=True, emit=True, users_at=users_at)

    for _ in publish_slices(spark, data_dir, topic_dir, slices, files, arrivals):
        stream = spark.readStream.schema(envelope_schema()).parquet(f"{topic_dir}/slice-*")
        run_to_completion(stream, "live-users", f"{root}/_checkpoint", handle)
    return state


def alerts_stream_fresh_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              slices: int = 6) -> DataFrame:
    """Update-style alerts that look users up in the users table as it stands at each emission.

    ``users_at`` is the latest record time that the service had read by then.
    """
    state = run_live_users(spark, data_dir, out_dir or work_dir(spark, "alerts-fresh-users"), slices)
    emitted = read_batches(spark, state.emitted)
    return emitted if emitted is not None else spark.createDataFrame([], EMITTED_AT)
