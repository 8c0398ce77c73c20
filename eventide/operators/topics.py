"""Raw topic records: framing, registry checks, decoding and encoding.

A raw record carries binary key and value. Values of the Avro topics are
framed: a zero byte, a 4-byte big-endian schema id and the Avro body of the
subject's record. The registry maps schema ids to subjects and holds each
schema's definition; it is a handful of rows, read once on the driver to
build the decoders, like a registry client fetching schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import TOPIC_USERS_REKEYED, subject_of
from eventide.functions import avro
from eventide.functions.binary import bytes_to_long

# Output names of Avro fields whose Spark column is spelled differently.
COLUMN_NAMES = {"phoneNumber": "phone_number", "userId": "user_id",
                "transactionId": "transaction_id"}


def column_name(field: str) -> str:
    return COLUMN_NAMES.get(field, field)


class Registry:
    """Schema registry rows, read once: subjects, versions and record layouts by id."""

    def __init__(self, registry: DataFrame):
        self.frame = registry
        self.rows = [r.asDict() for r in registry.select("schema_id", "subject", "version", "definition").collect()]

    def layouts(self, subject: str) -> dict[int, tuple]:
        """Schema id -> field layout of every schema registered under ``subject``."""
        return {r["schema_id"]: avro.parse_layout(r["definition"]) for r in self.rows if r["subject"] == subject}

    def latest(self, subject: str) -> tuple[int, tuple]:
        """Schema id and layout of the newest version registered under ``subject``."""
        rows = sorted((r for r in self.rows if r["subject"] == subject), key=lambda r: r["version"])
        if not rows:
            raise KeyError(f"no schema registered under {subject!r}")
        return rows[-1]["schema_id"], avro.parse_layout(rows[-1]["definition"])


def _registry(registry) -> Registry:
    return registry if isinstance(registry, Registry) else Registry(registry)


def subject_layouts(registry, subject: str) -> dict[int, tuple]:
    """Schema id -> field layout of every schema registered under ``subject``."""
    return _registry(registry).layouts(subject)


def subject_schema_id(registry, subject: str) -> tuple[int, tuple]:
    """Latest schema id and layout registered under ``subject``."""
    return _registry(registry).latest(subject)


def with_header(raw: DataFrame, registry) -> DataFrame:
    """Add schema_id, the first byte and the subjects registered for the id.

    The registry rows are already on the driver, so the id -> subjects lookup
    is a literal map in the expression: no join, and its size is the
    registry's.
    """
    by_id: dict[int, set[str]] = {}
    for r in _registry(registry).rows:
        by_id.setdefault(r["schema_id"], set()).add(r["subject"])
    framed = raw.withColumn("schema_id", avro.header_schema_id("value")).withColumn(
        "_magic", avro.header_magic("value"))
    if not by_id:
        return framed.withColumn("_subjects", F.lit(None).cast("array<string>"))
    mapping = F.create_map(*[c for sid, subjects in sorted(by_id.items())
                             for c in (F.lit(sid), F.array(*[F.lit(x) for x in sorted(subjects)]))])
    return framed.withColumn("_subjects", F.when(F.col("schema_id").isNotNull(),
                                                 F.try_element_at(mapping, F.col("schema_id"))))


def value_reason(topic: Column | None = None) -> Column:
    """First reason a framed value cannot be decoded, or null; needs with_header and decode columns."""
    t = topic if topic is not None else F.col("topic")
    size = F.octet_length("value")
    return (
        F.when(F.col("value").isNull() & (t != F.lit(TOPIC_USERS_REKEYED)), F.lit("null_value"))
        .when(F.col("value").isNull(), F.lit(None))
        .when(size < avro.HEADER_BYTES, F.lit("short_header"))
        .when(F.col("_magic") != 0, F.lit("bad_magic"))
        .when(F.col("_subjects").isNull(), F.lit("unknown_schema"))
        .when(~F.array_contains("_subjects", F.concat(t, F.lit("-value"))), F.lit("schema_mismatch"))
        .when(F.col("_avro_end").isNull(), F.lit("bad_body"))
        .when(F.col("_avro_end") < size, F.lit("trailing_bytes"))
    )


def key_ok() -> Column:
    return F.coalesce(F.octet_length("key") == 8, F.lit(False))


def record_reason() -> Column:
    """Value reason, then for the rekeyed users topic a key that is not 8 bytes."""
    return F.coalesce(
        value_reason(),
        F.when((F.col("topic") == F.lit(TOPIC_USERS_REKEYED)) & ~key_ok(), F.lit("bad_key")),
    )


def decode_topics(raw: DataFrame, registry: DataFrame, topics) -> DataFrame:
    """Raw records of ``topics`` with header, decoded fields, ``value_reason`` and ``reason``.

    One pass over the records: each record is decoded with the layout of its
    own schema id when that id is registered under its topic's subject.
    """
    topics = list(topics)
    registry = _registry(registry)
    layouts: list[tuple] = []
    choose = None
    for topic in topics:
        by_id = subject_layouts(registry, subject_of(topic))
        if not by_id:
            raise KeyError(f"no schema registered under {subject_of(topic)!r}")
        for sid, lay in by_id.items():
            if lay not in layouts:
                layouts.append(lay)
            cond = (F.col("topic") == topic) & (F.col("schema_id") == sid)
            idx = F.lit(layouts.index(lay))
            choose = F.when(cond, idx) if choose is None else choose.when(cond, idx)
    framed = with_header(raw.where(F.col("topic").isin(*topics)), registry)
    decoded = avro.decode_layouts(framed, layouts, choose)
    for name in {f for lay in layouts for f, _ in lay}:
        if column_name(name) != name:
            decoded = decoded.withColumnRenamed(name, column_name(name))
    return decoded.withColumn("value_reason", value_reason()).withColumn("reason", record_reason())


def decode_topic(raw: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """``decode_topics`` for one topic."""
    return decode_topics(raw, registry, [topic])


def decoded_transactions(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Accepted records of the transactions topic as typed transactions."""
    d = decode_topic(raw, registry, "transactions")
    return d.where(F.col("value_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "ts", "id", "amount", "outgoing", "type", "country", "user_id")


def decoded_users(raw: DataFrame, registry: DataFrame, topics=("users", TOPIC_USERS_REKEYED)) -> DataFrame:
    """Accepted user values; a null value on the rekeyed topic is a delete.

    Keys are not checked here; the rekeyed users table checks them.
    """
    return decode_topics(raw, registry, topics).where(F.col("value_reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset", "ts",
        F.col("value").isNull().alias("is_delete"), "id", "email", "phone_number", "key")


def rejects(raw: DataFrame, registry: DataFrame, topics) -> DataFrame:
    """Every record of ``topics`` that cannot be decoded, with the first reason and raw bytes."""
    return decode_topics(raw, registry, topics).where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "reason", "schema_id", "ts", "key", "value")


def users_from_rekeyed(raw: DataFrame, registry) -> DataFrame:
    """Current users from the rekeyed topic: latest record per 8-byte key; null values delete."""
    d = decode_topic(raw, registry, TOPIC_USERS_REKEYED)
    usable = d.where(F.col("value_reason").isNull() & key_ok()).select(
        bytes_to_long("key").alias("user_id"), "kafka_offset", "kafka_partition",
        F.when(F.col("value").isNotNull(), F.struct("email", "phone_number")).alias("user"))
    latest = usable.groupBy("user_id").agg(F.max(F.struct("kafka_offset", "kafka_partition", "user")).alias("_l"))
    return latest.where(F.col("_l.user").isNotNull()).select(
        "user_id", F.col("_l.user.email").alias("email"), F.col("_l.user.phone_number").alias("phone_number"))
