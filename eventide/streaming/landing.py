"""Landing the transactions topic as a stream into a typed table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.conform import conform_transactions
from eventide.session import work_dir
from eventide.streaming.common import BATCH, read_batches, read_stream, run_to_completion, unseen, write_batch


def run_landing(spark: SparkSession, data_dir: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Land ``txn_log`` as a stream: conformed rows to ``transactions``, rejects to ``quarantine``.

    Each record lands once: replays of an id already landed (in either table)
    are skipped, while retries with a new offset are new records.
    """
    accepted, rejected, ids = f"{out_dir}/transactions", f"{out_dir}/quarantine", f"{out_dir}/_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(spark, batch, ids, batch_id)
        rows = conform_transactions(fresh).persist()
        try:
            write_batch(rows.where(F.col("reason").isNull()).drop("reason"), accepted, batch_id)
            write_batch(rows.where(F.col("reason").isNotNull()), rejected, batch_id)
            write_batch(rows.select("kafka_partition", "kafka_offset"), ids, batch_id)
        finally:
            rows.unpersist()

    stream = read_stream(spark, data_dir, "txn_log", max_files_per_trigger)
    run_to_completion(stream, "land-transactions", f"{out_dir}/_checkpoint", handle)


def land_transactions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the landing stream to completion and return the typed transactions table."""
    out = out_dir or work_dir(spark, "landing-stream")
    run_landing(spark, data_dir, out)
    return read_batches(spark, f"{out}/transactions").drop(BATCH)
