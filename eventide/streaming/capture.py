"""Capture the first time slice of an output that is still being written.

The capture is a stream of its own over the service's output. It ends by itself
once the output has passed the slice, or once the service has stopped, and leaves
the service alone. Time is the service's own progress, so a capture repeats.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.streaming.alerts import EMITTED_AT, AlertState, run_live_users
from eventide.streaming.common import BATCH, path_exists

DAY = dt.timedelta(days=1)


def capture_slice(spark: SparkSession, output: str, schema: str, clock: str, length: dt.timedelta, root: str,
                  running: Callable[[], bool]) -> DataFrame:
    """Rows of the batch folder ``output`` whose ``clock`` is less than ``length`` after the first one's.

    The output may not exist yet. Batches must come in the order of ``clock``.
    """
    captured = f"{root}/captured"
    while not path_exists(spark, output):
        if not running() and not path_exists(spark, output):
            return spark.createDataFrame([], schema)
        time.sleep(1)
    rows = spark.readStream.schema(schema).parquet(output)
    query = (rows.writeStream.queryName("capture").format("parquet").option("path", captured)
             .option("checkpointLocation", f"{root}/_checkpoint_capture").trigger(processingTime="1 second").start())
    try:
        over = False
        while not over:
            last = not running()  # asked first: what a stopped service wrote is then read below
            query.processAllAvailable()
            found = spark.read.schema(schema).parquet(captured)
            first, latest = found.agg(F.min(clock), F.max(clock)).first()
            over = last or (first is not None and latest >= first + length)
    finally:
        query.stop()
    if first is None:
        return found
    return found.where(F.col(clock) < F.lit(first) + F.lit(length))


def start_alert_service(spark: SparkSession, data_dir: str, root: str) -> Future:
    """Start the alert service in the background; its result comes when both topics are read."""
    starter = ThreadPoolExecutor(1, "alert-service")
    service = starter.submit(run_live_users, spark, data_dir, root, slices=6)
    starter.shutdown(wait=False)  # takes no more work; the service goes on
    return service


def capture_alerts(spark: SparkSession, service: Future, root: str, length: dt.timedelta = DAY) -> DataFrame:
    """Count the alerts that a running ``service`` sends to ``root`` in its first time slice.

    An alert that a later batch sends again, or that a retry raises, counts each time.
    """
    found = capture_slice(spark, AlertState(root).emitted, EMITTED_AT, "users_at", length, root, lambda: not service.done())
    if service.done():
        service.result()  # raises what the service failed with
    # A batch sends a record once; a batch that was written again after a failure shows up twice.
    sent = found.dropDuplicates([BATCH, "kafka_partition", "kafka_offset"])
    return sent.groupBy("user_id", "transaction_id", "code", "message").agg(F.count("*").alias("n_captured"))


def capture_running_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start the alert service and capture the first day of its alerts while it goes on."""
    root = out_dir or work_dir(spark, "capture-alerts")
    return capture_alerts(spark, start_alert_service(spark, data_dir, root), root)
