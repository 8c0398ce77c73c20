"""Stream sources and exactly-once batch sinks."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide import schemas
from eventide.session import path_exists, setting, times_as_numbers
from eventide.sources.tables import table_path

BATCH = "_batch"
# Beside the batches, the schema of their rows: a folder whose batches are all
# empty can then be read too.
SCHEMA = "_schema"


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which keyed state with timers needs."""
    return setting(spark, STATE_PROVIDER, ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream with its declared schema.

    A table stored as a folder is streamed directly; a single file is picked
    out of its folder with a name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``_batch=<id>``; a re-run replaces only that batch.

    With ``partition_by``, the rows of a folder are brought together first, in tasks of
    even size. Otherwise every task would write a small file into every folder.
    """
    rows = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    schema_path = f"{path}/{SCHEMA}"
    if not path_exists(df.sparkSession, f"{schema_path}/_SUCCESS"):
        text = df.sparkSession.range(1, numPartitions=1).select(F.lit(rows.schema.json()))
        text.write.mode("overwrite").text(schema_path)
    with times_as_numbers(df.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by, BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None, schema=None) -> DataFrame | None:
    """All committed batches of a batch folder (optionally only those before a batch id)."""
    if not path_exists(spark, path):
        return None
    if schema is None:
        schema = StructType.fromJson(json.loads(spark.read.text(f"{path}/{SCHEMA}").first()[0]))
    df = spark.read.schema(schema).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def read_partitions(spark: SparkSession, path: str, column: str, values) -> DataFrame | None:
    """Only the ``column=value`` folders of a partitioned folder, so listing stays per value.

    A plain read would list every partition of the history before pruning.
    """
    paths = [f"{path}/{column}={v}" for v in values]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    return spark.read.option("basePath", path).parquet(*paths)


def run_to_completion(stream: DataFrame, name: str, checkpoint: str,
                      handler: Callable[[DataFrame, int], None], timeout_s: int | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records committed batches, so calling this again resumes
    after the last one and re-processes nothing. It runs as long as it takes
    unless ``timeout_s`` is given. The query's name ends in a random part, as
    the session may run the same job on another folder at the same time.
    """
    query = (stream.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:12]}")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {name} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def not_seen_before(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int,
                    key: tuple[str, str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Rows of ``batch``, copies included, whose key no earlier batch has written to ``seen_path``.

    Earlier ids are read only for the partitions and offset ranges present in
    the batch, so Parquet statistics skip most of the history.
    """
    part, off = key
    prior = read_batches(spark, seen_path, before=batch_id)
    if prior is None:
        return batch
    # One row per kafka partition present in the batch.
    bounds = batch.groupBy(part).agg(F.min(off).alias("lo"), F.max(off).alias("hi")).collect()
    if not bounds:
        return batch
    cond = None
    for b in bounds:
        c = (F.col(part) == b[part]) & F.col(off).between(b["lo"], b["hi"])
        cond = c if cond is None else cond | c
    seen = prior.where(cond).select(part, off).distinct()
    return batch.join(seen, [part, off], "left_anti")


def unseen(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int,
           key: tuple[str, str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Records of ``batch`` (once each) whose key no earlier batch has written to ``seen_path``."""
    return not_seen_before(spark, batch, seen_path, batch_id, key).dropDuplicates([*key])
