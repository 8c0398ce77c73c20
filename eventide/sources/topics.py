"""Reading and capturing topics, batch or streaming.

A topic is either a Kafka topic (``fmt="kafka"`` with the usual options;
this path needs the Kafka connector on the classpath) or a folder of files
with the columns of Spark's Kafka source: key, value, topic, partition,
offset, timestamp. Landed tables use kafka_partition, kafka_offset and ts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import utf8_decode
from eventide.functions.windows import shift
from eventide.operators.records import records_once


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet", stream: bool = False,
               schema=None, **options) -> DataFrame:
    """Open a topic as a batch or streaming DataFrame; file topics need an explicit schema to stream."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to the landed-table names the jobs use.

    partition, offset and timestamp become kafka_partition, kafka_offset and
    ts, so the raw-record jobs (decoding, quarantine, splitter) run on a Kafka
    stream or batch read unchanged.
    """
    return (records.withColumnRenamed("partition", "kafka_partition")
            .withColumnRenamed("offset", "kafka_offset")
            .withColumnRenamed("timestamp", "ts")
            .select("topic", "kafka_partition", "kafka_offset", "ts", "key", "value"))


def string_records(records: DataFrame) -> DataFrame:
    """Binary keys and values as UTF-8 text (ill-formed bytes become U+FFFD)."""
    return records.withColumn("key", utf8_decode("key")).withColumn("value", utf8_decode("value"))


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as unkeyed records, one per line: (key null, value). Not the CSV reader."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.lit(None).cast("string").alias("key"), F.col("value"))


def first_slice(records: DataFrame, slice_micros: int, ts: str = "ts") -> DataFrame:
    """Records (once each) from the beginning of an output up to ``slice_micros`` after its first record.

    The start is a scalar subquery over the output, evaluated once; the slice
    is by record time, so a capture repeats exactly.
    """
    first: Column = records.select(F.min(ts)).scalar()
    return records_once(records.where(F.col(ts) < shift(first, slice_micros)))
