"""The alert service on raw Avro topics: users and transactions in, framed alerts out.

One stream reads all topics. A micro-batch decodes its records once, puts
undecodable ones into the quarantine, republishes users under their id and hands
the rest to the live alerts (see ``streaming.live_alerts``), which are in the
alerts topic when the batch ends. A user who turns up after a transaction still
counts, and how the topics were cut into batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.config import AVRO_TOPICS, TOPIC_TRANSACTIONS, TOPIC_USERS, TOPIC_USERS_REKEYED, subject_of
from eventide.functions import avro
from eventide.functions.binary import bytes_to_long, long_to_bytes
from eventide.operators import topics as T
from eventide.operators.alerts import with_alert_fields
from eventide.plans.records import alert_records
from eventide.session import materialize, work_dir
from eventide.sources import tables
from eventide.streaming.common import read_stream, run_to_completion, write_batch
from eventide.streaming.live_alerts import accept, publish, still_known

# Republished users follow all records that the rekeyed topic already holds.
BEHIND_ALL = 1 << 62

ALERT_RECORD_COLUMNS = "source_partition int, source_offset long, user_id long, transaction_id long, key binary, value binary"


def _republish(users: DataFrame, registry: T.Registry, topic_dir: str, batch_id: int) -> None:
    """Append accepted users to the rekeyed topic, keyed by their id."""
    schema_id, layout = T.subject_schema_id(registry, subject_of(TOPIC_USERS_REKEYED))
    fields = {name: F.col(T.column_name(name)) for name, _ in layout}
    write_batch(users.select(long_to_bytes("id").alias("key"), avro.encode_framed(layout, fields, schema_id).alias("value"),
                             "ts"), topic_dir, batch_id)


def run_alert_service(spark: SparkSession, records: DataFrame, registry: T.Registry, root: str) -> str:
    """Process what the stream of raw ``records`` holds now; returns the folder of the alerts topic.

    Called again on the same ``root``, it goes on after the last record.
    """

    def framed(due: DataFrame) -> DataFrame:
        return alert_records(with_alert_fields(due), registry).select(
            F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
            "user_id", "transaction_id", "key", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(T.decode_topics(batch, registry, AVRO_TOPICS), "decoded-records")
        write_batch(decoded.where(F.col("reason").isNotNull()).select(
            "topic", "kafka_partition", "kafka_offset", "ts", "reason", "schema_id", "key", "value"),
            f"{root}/quarantine", batch_id)
        accepted = decoded.where(F.col("reason").isNull())
        users = accepted.where(F.col("topic") == TOPIC_USERS)
        _republish(users, registry, f"{root}/users_rekeyed", batch_id)
        profile = F.struct("id", "email", "phone_number")
        changes = users.select(
            F.col("id").alias("user_id"), (F.col("kafka_offset") + F.lit(BEHIND_ALL)).alias("kafka_offset"),
            "kafka_partition", profile.alias("profile"),
        ).unionByName(accepted.where(F.col("topic") == TOPIC_USERS_REKEYED).select(
            bytes_to_long("key").alias("user_id"), "kafka_offset", "kafka_partition",
            F.when(F.col("value").isNotNull(), profile).alias("profile")))
        transactions = accepted.where(F.col("topic") == TOPIC_TRANSACTIONS).select(*schemas.TXN_LOG.fieldNames())
        accept(spark, root, batch_id, transactions, changes)
        publish(spark, root, framed)

    run_to_completion(records, "alert-service", f"{root}/_checkpoint", handle)
    return f"{root}/alerts"


def alert_service_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert service over the landed topics; returns its alerts of users who are still known."""
    registry = T.Registry(tables.registry(spark, data_dir))
    stream = read_stream(spark, data_dir, "service_records", max_files_per_trigger)
    root = out_dir or work_dir(spark, "alert-service")
    run_alert_service(spark, stream, registry, root)
    published = still_known(spark, root)
    if published is None:
        return spark.createDataFrame([], ALERT_RECORD_COLUMNS)
    return published.select([field.split()[0] for field in ALERT_RECORD_COLUMNS.split(", ")])
