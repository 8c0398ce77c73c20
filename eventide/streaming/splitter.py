"""The splitter service as a stream: keyed strings in, token records appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.config import SPLIT_SEPARATOR
from eventide.plans.splitter import split_records
from eventide.session import work_dir
from eventide.streaming.common import BATCH, read_batches, read_stream, run_to_completion, unseen, write_batch


def run_splitter(spark: SparkSession, data_dir: str, out_dir: str, sep: str = SPLIT_SEPARATOR,
                 max_files_per_trigger: int | None = None) -> None:
    """Split the splitter-input stream into ``<out_dir>/tokens``, resumable from ``<out_dir>/_checkpoint``.

    Stateless per record; a replayed record (same partition and offset) is
    recognised against the ids already written and yields no tokens again.
    """
    tokens_path = f"{out_dir}/tokens"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(spark, batch, tokens_path, batch_id)
        write_batch(split_records(fresh, sep), tokens_path, batch_id)

    stream = read_stream(spark, data_dir, "text_lines", max_files_per_trigger)
    run_to_completion(stream, "splitter", f"{out_dir}/_checkpoint", handle)


def splitter_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the splitter stream to completion and return its output topic."""
    out = out_dir or work_dir(spark, "splitter-stream")
    run_splitter(spark, data_dir, out)
    return read_batches(spark, f"{out}/tokens").drop(BATCH)
