"""Jobs over raw topic records: decoding, quarantine, encoding and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import AVRO_TOPICS, TOPIC_SPLITTER_INPUT, TOPIC_TRANSACTIONS, TOPIC_USERS_REKEYED, subject_of
from eventide.functions import avro
from eventide.functions.binary import bytes_to_long, long_to_bytes, utf8_decode, utf8_encode
from eventide.operators import topics as T
from eventide.operators.alerts import alerts
from eventide.operators.conform import conform_transactions as conform
from eventide.operators.records import records_once
from eventide.operators.schema_change import read_under
from eventide.operators.tables import current_users
from eventide.plans.json_lines import USERS_PREFIX, rejected_lines
from eventide.plans.splitter import split_records, split_values
from eventide.schemas import REGISTRY_SCHEMAS
from eventide.session import path_exists, work_dir
from eventide.sources import tables
from eventide.sources.sinks import append_topic


def _raw(spark, data_dir):
    return tables.raw_records(spark, data_dir), T.Registry(tables.registry(spark, data_dir))


def _published(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Append ``df`` to a topic folder and return what the folder now holds."""
    target = out_dir or work_dir(spark, name)
    append_topic(df, target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ keys and strings


def decode_long_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-byte big-endian keys of the rekeyed users topic; other lengths are not keys."""
    raw = tables.raw_records(spark, data_dir).where(F.col("topic") == TOPIC_USERS_REKEYED)
    return raw.select("kafka_partition", "kafka_offset", bytes_to_long("key").alias("user_key"),
                      T.key_ok().alias("key_ok"))


def decode_string_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splitter-input records as UTF-8 text; ill-formed bytes become U+FFFD."""
    raw = tables.raw_records(spark, data_dir).where(F.col("topic") == TOPIC_SPLITTER_INPUT)
    return raw.select("kafka_partition", "kafka_offset", utf8_decode("key").alias("key"),
                      utf8_decode("value").alias("value"))


def splitter_from_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The splitter on raw bytes: decode, split, and append UTF-8 token records."""
    lines = decode_string_records(spark, data_dir)
    tokens = split_records(lines).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        "position", utf8_encode("key").alias("key"), utf8_encode("token").alias("value"))
    return _published(spark, tokens, out_dir, "splitter-output")


def publish_token_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splitter tokens as binary records appended to the output topic."""
    tokens = split_values(spark, data_dir).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        "position", utf8_encode("key").alias("key"), utf8_encode("token").alias("value"))
    return _published(spark, tokens, out_dir, "splitter-output")


# ------------------------------------------------------------------ decoding and quarantine


def record_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and schema id, and whether the id is registered for the topic."""
    raw, registry = _raw(spark, data_dir)
    framed = T.with_header(raw.where(F.col("topic").isin(*AVRO_TOPICS)), registry)
    registered = F.coalesce(F.array_contains("_subjects", F.concat(F.col("topic"), F.lit("-value"))), F.lit(False))
    return (framed.groupBy("topic", "schema_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.max(registered).alias("registered")))


def decode_avro_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions from framed Avro values; records that fail are left out."""
    raw, registry = _raw(spark, data_dir)
    return T.decoded_transactions(raw, registry)


# A changed Transaction record: no direction, always a country, and a currency.
PROPOSED_TRANSACTION = """
{"type": "record", "name": "Transaction", "fields": [
    {"name": "id", "type": "long"},
    {"name": "amount", "type": "double", "default": 0},
    {"name": "type", "type": "string"},
    {"name": "country", "type": "string"},
    {"name": "userId", "type": ["null", "long"], "default": null},
    {"name": "currency", "type": "string", "default": "EUR"}]}
"""


def transactions_under_new_schema(spark: SparkSession, data_dir: str,
                                  new_definition: str = PROPOSED_TRANSACTION) -> DataFrame:
    """All stored transactions as a changed record definition would read them, before it is registered."""
    raw, registry = _raw(spark, data_dir)
    return read_under(raw, registry, TOPIC_TRANSACTIONS, new_definition)


def decode_avro_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from both users topics; rekeyed tombstones become deletes."""
    raw, registry = _raw(spark, data_dir)
    return T.decoded_users(raw, registry).drop("key")


def record_decode_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of Avro-topic records that cannot be decoded, with the first reason."""
    raw, registry = _raw(spark, data_dir)
    bad = T.rejects(raw, registry, AVRO_TOPICS)
    target = out_dir or work_dir(spark, "record-quarantine")
    bad.write.parquet(target)
    return spark.read.parquet(target).select("topic", "kafka_partition", "kafka_offset", "reason", "schema_id")


def land_raw_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw transactions topic: typed table plus a quarantine with reasons and bytes."""
    raw, registry = _raw(spark, data_dir)
    out = out_dir or work_dir(spark, "landed-transactions")
    decoded = T.decode_topic(raw, registry, "transactions")
    decoded.write.parquet(f"{out}/_decoded")
    staged = spark.read.parquet(f"{out}/_decoded")
    staged.where(F.col("value_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "ts", "id", "amount", "outgoing", "type", "country", "user_id",
    ).write.parquet(f"{out}/transactions")
    staged.where(F.col("value_reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "ts", F.col("value_reason").alias("reason"),
        "schema_id", "key", "value").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/transactions")


def rekey_users_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Decode the users topic, key users by id and write the rekeyed stage.

    The stage is hash-partitioned by user id into ``partitions`` key
    partitions (by default the session's shuffle partitions), as a keyed topic
    is, so one user's records stay together and each key partition is one task;
    undecodable records go to a quarantine with their reason.
    """
    raw, registry = _raw(spark, data_dir)
    out = out_dir or work_dir(spark, "users-rekeyed")
    decoded = T.decode_topic(raw, registry, "users")
    good = decoded.where(F.col("value_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "ts", F.col("id").alias("user_id"), "email", "phone_number")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The hash by which repartition() deals rows out, so no two key partitions share a task.
    key_partition = F.pmod(F.hash("user_id"), F.lit(partitions)).cast("int")
    (good.withColumn("key_partition", key_partition)
         .repartition(partitions, "user_id")
         .sortWithinPartitions("key_partition", "user_id", "kafka_partition", "kafka_offset")
         .write.partitionBy("key_partition").parquet(f"{out}/stage"))
    (decoded.where(F.col("value_reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "ts", F.col("value_reason").alias("reason"),
                    "schema_id", "key", "value")
            .write.parquet(f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/stage").drop("key_partition")


def users_table_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users table built from the raw rekeyed users topic."""
    raw, registry = _raw(spark, data_dir)
    return T.users_from_rekeyed(raw, registry)


# ------------------------------------------------------------------ encoding and publishing


def alert_records(rows: DataFrame, registry: T.Registry) -> DataFrame:
    """Alert rows with their record for the alerts topic: 8-byte user id as key, framed Avro as value."""
    sid, layout = T.subject_schema_id(registry, subject_of("alerts"))
    values = {"userId": F.col("user_id"), "transactionId": F.col("transaction_id"),
              "code": F.col("code"), "message": F.col("message")}
    return rows.withColumn("key", long_to_bytes("user_id")).withColumn(
        "value", avro.encode_framed(layout, values, sid))


def publish_alert_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts as keyed binary records: 8-byte user id key, framed Avro value."""
    registry = T.Registry(tables.registry(spark, data_dir))
    rows = alerts(tables.txn_log(spark, data_dir), tables.user_log(spark, data_dir))
    recs = alert_records(rows, registry).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        "key", "value")
    return _published(spark, recs, out_dir, "alerts-topic")


def transaction_alerts_from_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alert job as deployed: raw Avro transactions and rekeyed users in, framed alerts out."""
    raw, registry = _raw(spark, data_dir)
    out = out_dir or work_dir(spark, "alerts-from-records")
    txn = T.decoded_transactions(raw, registry)
    T.rejects(raw, registry, AVRO_TOPICS).write.parquet(f"{out}/quarantine")
    users = T.users_from_rekeyed(raw, registry).select("user_id")
    rows = alerts(txn, None, users=users)
    recs = alert_records(rows, registry).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        "user_id", "transaction_id", "key", "value")
    append_topic(recs, f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def encode_avro_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed transactions as framed Avro values for the transactions topic."""
    registry = T.Registry(tables.registry(spark, data_dir))
    sid, layout = T.subject_schema_id(registry, subject_of("transactions"))
    rows = conform(records_once(tables.txn_log(spark, data_dir))).where(F.col("reason").isNull())
    values = {"id": F.col("id"), "amount": F.col("amount"), "outgoing": F.col("outgoing"),
              "type": F.col("type"), "country": F.col("country"), "userId": F.col("user_id")}
    recs = rows.select("kafka_partition", "kafka_offset", avro.encode_framed(layout, values, sid).alias("value"))
    return _published(spark, recs, out_dir, "transactions-topic")


def encode_avro_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current users table as keyed, framed Avro records for the rekeyed users topic."""
    registry = T.Registry(tables.registry(spark, data_dir))
    sid, layout = T.subject_schema_id(registry, subject_of(TOPIC_USERS_REKEYED))
    users = current_users(tables.user_log(spark, data_dir))
    values = {"id": F.col("user_id"), "email": F.col("email"), "phoneNumber": F.col("phone_number")}
    recs = users.select("user_id", long_to_bytes("user_id").alias("key"),
                        avro.encode_framed(layout, values, sid).alias("value"))
    return _published(spark, recs, out_dir, "users-rekeyed-topic")


def avro_round_trip_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Avro records whose re-encoding differs from their original bytes."""
    raw, registry = _raw(spark, data_dir)
    decoded = T.decode_topics(raw, registry, AVRO_TOPICS).where(
        F.col("value_reason").isNull() & F.col("value").isNotNull())
    reencoded = None
    for topic in AVRO_TOPICS:
        for sid, layout in T.subject_layouts(registry, subject_of(topic)).items():
            values = {name: F.col(T.column_name(name)) for name, _ in layout}
            cond = (F.col("topic") == topic) & (F.col("schema_id") == sid)
            enc = avro.encode_framed(layout, values, sid)
            reencoded = F.when(cond, enc) if reencoded is None else reencoded.when(cond, enc)
    return decoded.where(~reencoded.eqNullSafe(F.col("value"))).select("topic", "kafka_partition", "kafka_offset")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records per source and first reason, for monitoring the landing jobs.

    Sources are the Avro topics of the raw records and the two kinds of
    key:{json} files; counts come from the same checks as the quarantines.
    """
    raw, registry = _raw(spark, data_dir)
    records = T.rejects(raw, registry, AVRO_TOPICS).select(F.col("topic").alias("source"), "reason")
    kind = F.when(F.col("source_file").startswith(USERS_PREFIX), "users json lines").otherwise("transactions json lines")
    lines = rejected_lines(tables.json_lines(spark, data_dir)).select(kind.alias("source"), "reason")
    return records.unionByName(lines).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_records"))


# A registered definition under further ids: (id, subject, the id that has the definition).
LATE_SCHEMAS = ((7, "transactions-value", 2), (42, "users-value", 1), (42, "users_rekeyed-value", 1))


def replay_quarantined_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               added: tuple[tuple[int, str, int], ...] = LATE_SCHEMAS) -> DataFrame:
    """Test the quarantined records again with the schemas ``added`` since, and land what now decodes.

    Recovered records go to ``<out>/transactions`` and ``<out>/users``, those that
    still fail to ``<out>/quarantine``. A second run into the same folder leaves
    it as it is.
    """
    raw, registry = _raw(spark, data_dir)
    out = out_dir or work_dir(spark, "replayed-records")
    definitions = {row["schema_id"]: row["definition"] for row in registry.rows}
    rows = [(new_id, subject, 1, definitions[known_id]) for new_id, subject, known_id in added]
    both = registry.frame.unionByName(spark.createDataFrame(rows, REGISTRY_SCHEMAS))
    quarantined = T.rejects(raw, registry, AVRO_TOPICS).withColumnsRenamed({"reason": "first_reason", "schema_id": "first_id"})
    if not path_exists(spark, f"{out}/tested/_SUCCESS"):
        T.decode_topics(quarantined, T.Registry(both), AVRO_TOPICS).write.mode("overwrite").parquet(f"{out}/tested")
    tested = spark.read.parquet(f"{out}/tested")
    accepted = tested.where(F.col("reason").isNull())
    landed = {
        "transactions": accepted.where(F.col("topic") == TOPIC_TRANSACTIONS).select(
            "kafka_partition", "kafka_offset", "ts", "id", "amount", "outgoing", "type", "country", "user_id"),
        "users": accepted.where(F.col("topic") != TOPIC_TRANSACTIONS).select(
            "topic", "kafka_partition", "kafka_offset", "ts", "key", "id", "email", "phone_number"),
        "quarantine": tested.where(F.col("reason").isNotNull()).select(
            "topic", "kafka_partition", "kafka_offset", "ts", "reason", "schema_id", "key", "value"),
    }
    for name, part in landed.items():
        if not path_exists(spark, f"{out}/{name}/_SUCCESS"):
            part.write.mode("overwrite").parquet(f"{out}/{name}")
    return tested.select("topic", "kafka_partition", "kafka_offset", F.col("first_reason").alias("reason"),
                         F.col("reason").alias("new_reason"), F.when(F.col("reason").isNull(), F.col("id")).alias("id"))
