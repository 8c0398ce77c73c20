"""Avro bytes, long keys, UTF-8 text and the raw-record jobs."""

import random
import struct

import pytest
from pyspark.sql import functions as F

from avro_model import decode_value
from eventide.catalog import JOBS
from eventide.functions import avro
from eventide.functions.binary import bytes_to_long, long_to_bytes, utf8_decode
from eventide.schemas import ALERT_RECORD, TRANSACTION_RECORD, USER_RECORD

FIXED = [
    (TRANSACTION_RECORD, (1, 2.5, True, "w", "PL", 123), "0200000000000004400102770204504c02f601"),
    (TRANSACTION_RECORD, (-1, 0.0, False, "", None, None), "01000000000000000000000000"),
    (USER_RECORD, (0, "a@b", None), "00020661406200"),
    (ALERT_RECORD, (123, 54321, 12, "x"), "f601e2d006180278"),
]
TYPES = {"long": "bigint", "double": "double", "boolean": "boolean", "string": "string"}


def _frame(spark, layout, values):
    ddl = ", ".join(f"`{n}` {TYPES[k.lstrip('?')]}" for n, k in layout)
    return spark.createDataFrame([values], ddl)


@pytest.mark.parametrize("layout,values,hexed", FIXED)
def test_encode_matches_known_bytes(spark, layout, values, hexed):
    df = _frame(spark, layout, values)
    got = df.select(F.lower(F.hex(avro.encode_body(layout, {n: F.col(n) for n, _ in layout})))).collect()[0][0]
    assert got == hexed


@pytest.mark.parametrize("layout,values,hexed", FIXED)
def test_decode_known_bytes(layout, values, hexed):
    *fields, end = decode_value(bytes.fromhex(hexed), layout, start=0)
    assert tuple(fields) == values and end == len(bytes.fromhex(hexed))


def test_malformed_bodies():
    good = bytes.fromhex("0200000000000004400102770204504c02f601")
    assert decode_value(good[:-2], TRANSACTION_RECORD, 0)[-1] is None          # ends early
    assert decode_value(good[:-3] + b"\x04\xf6\x01", TRANSACTION_RECORD, 0)[-1] is None  # union index 2
    bad_utf8 = bytes.fromhex("020000000000000440010277") + b"\x02\x04\xff\xfe" + b"\x00"
    assert decode_value(bad_utf8, TRANSACTION_RECORD, 0)[-1] is None
    assert decode_value(good + b"\x00", TRANSACTION_RECORD, 0)[-1] == len(good)  # trailing byte left
    assert decode_value(b"\xff" * 11, (("id", "long"),), 0)[-1] is None         # varint too long


def test_round_trip_random_records(spark):
    rnd = random.Random(11)
    longs = [0, 1, -1, 63, 64, -64, -65, 2 ** 31, -2 ** 63, 2 ** 63 - 1]
    rows = [(rnd.choice(longs + [rnd.randint(-2 ** 63, 2 ** 63 - 1)]),
             rnd.choice([0.0, -0.0, 1e308, 5e-324, float("inf"), -1.5, rnd.random()]),
             rnd.choice([True, False]), rnd.choice(["", "a", "é" * 50, "中", "x" * 300]),
             rnd.choice([None, "PL", "Zürich"]), rnd.choice([None, 0, -5, 10 ** 15])) for _ in range(500)]
    df = spark.createDataFrame(rows, "id bigint, amount double, outgoing boolean, type string, "
                                     "country string, userId bigint")
    enc = df.select(avro.encode_framed(TRANSACTION_RECORD, {c: F.col(c) for c in df.columns}, 2).alias("value"))
    decoded = [decode_value(bytes(r.value), TRANSACTION_RECORD) for r in enc.collect()]
    assert [tuple(d[:-1]) for d in decoded] == rows
    assert all(bytes(r.value)[:5] == b"\x00\x00\x00\x00\x02" for r in enc.collect())


def test_long_keys_and_utf8(spark):
    df = spark.createDataFrame([(123,), (-1,), (None,)], "k bigint")
    keys = [r[0] for r in df.select(long_to_bytes("k")).collect()]
    assert keys == [bytes.fromhex("000000000000007b"), b"\xff" * 8, None]
    raw = spark.createDataFrame([(b"\x00" * 7 + b"\x7b",), (b"\x01\x02\x03\x04",), (None,)], "k binary")
    assert [r[0] for r in raw.select(bytes_to_long("k")).collect()] == [123, None, None]
    text = spark.createDataFrame([(b"a\xffb",), (b"\xe2\x82\x28",), (b"",), (None,), ("é".encode(),)], "v binary")
    got = [r[0] for r in text.select(utf8_decode("v")).collect()]
    assert got == [b"a\xffb".decode("utf-8", "replace"), b"\xe2\x82\x28".decode("utf-8", "replace"), "", None, "é"]


def _brute_decode(raw_rows, registry_rows, topic):
    """Brute-force decoding of one topic in plain Python."""
    subjects = {}
    for r in registry_rows:
        subjects.setdefault(r.schema_id, set()).add(r.subject)
    layout = USER_RECORD if topic.startswith("users") else TRANSACTION_RECORD
    out = {}
    for r in raw_rows:
        if r.topic != topic:
            continue
        v = None if r.value is None else bytes(r.value)
        if v is None:
            reason = None if topic == "users_rekeyed" else "null_value"
        elif len(v) < 5:
            reason = "short_header"
        elif v[0] != 0:
            reason = "bad_magic"
        else:
            sid = struct.unpack(">i", v[1:5])[0]
            if sid not in subjects:
                reason = "unknown_schema"
            elif f"{topic}-value" not in subjects[sid]:
                reason = "schema_mismatch"
            else:
                end = decode_value(v, layout)[-1]
                reason = "bad_body" if end is None else ("trailing_bytes" if end < len(v) else None)
        if reason is None and topic == "users_rekeyed" and (r.key is None or len(r.key) != 8):
            reason = "bad_key"
        out[(r.kafka_partition, r.kafka_offset)] = reason
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_decodes_partition_each_topic(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{d}/raw_records.parquet").collect()
    registry = spark.read.parquet(f"{d}/registry_schemas.parquet").collect()
    rejects = {(r.topic, r.kafka_partition, r.kafka_offset): r.reason
               for r in JOBS["record_decode_rejects"](spark, d).collect()}
    accepted_txn = {(r.kafka_partition, r.kafka_offset) for r in JOBS["decode_avro_transactions"](spark, d).collect()}
    for topic in ("transactions", "users", "users_rekeyed"):
        want = _brute_decode(raw, registry, topic)
        got = {k[1:]: v for k, v in rejects.items() if k[0] == topic}
        assert got == {k: v for k, v in want.items() if v is not None}
        if topic == "transactions":
            assert accepted_txn == {k for k, v in want.items() if v is None}


def test_round_trip_of_landed_records_is_exact(spark, data_root):
    assert JOBS["avro_round_trip_mismatches"](spark, f"{data_root}/sf0.01").count() == 0


def test_published_alert_values_decode_back(spark, data_root):
    recs = JOBS["publish_alert_records"](spark, f"{data_root}/sf0.001").collect()
    assert recs
    for r in recs:
        user, txn, code, msg, end = decode_value(bytes(r.value), ALERT_RECORD)
        assert struct.unpack(">q", bytes(r.key))[0] == user and code == 12 and end == len(r.value)


def test_kafka_source_columns_feed_the_decoders(spark, data_root):
    from eventide.operators.topics import decoded_transactions
    from eventide.sources.topics import from_kafka_columns

    d = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{d}/raw_records.parquet")
    as_kafka = raw.select("topic", "key", "value", F.col("kafka_partition").alias("partition"),
                          F.col("kafka_offset").alias("offset"), F.col("ts").alias("timestamp"))
    registry = spark.read.parquet(f"{d}/registry_schemas.parquet")
    got = decoded_transactions(from_kafka_columns(as_kafka), registry).count()
    assert got == JOBS["decode_avro_transactions"](spark, d).count() > 0


def test_quarantine_summary_adds_up(spark, data_root):
    d = f"{data_root}/sf0.01"
    summary = {(r.source, r.reason): r.n_records for r in JOBS["quarantine_summary"](spark, d).collect()}
    records = JOBS["record_decode_rejects"](spark, d).groupBy("topic", "reason").count().collect()
    assert all(summary[(r.topic, r.reason)] == r["count"] for r in records)
    lines = JOBS["json_line_rejects"](spark, d).count()
    assert sum(v for (src, _), v in summary.items() if src.endswith("json lines")) == lines


def test_any_bytes_decode_as_value_by_value(spark):
    """Random and cut bodies, bad UTF-8 and unread rows, against the plain decoder."""
    rng = random.Random(4)
    good = bytes.fromhex("f6c001000000000000244001107075726368617365020c506f6c616e6402f601")
    values = [None, b"", good, good + b"x", b"\xff" * 12]
    values += [good[: rng.randrange(len(good))] for _ in range(40)]
    for _ in range(300):
        changed = bytearray(good)
        for _ in range(rng.randrange(1, 4)):
            changed[rng.randrange(len(good))] = rng.randrange(256)
        values.append(bytes(changed))
    rows = [(i, i % 3 if i % 7 else None, v) for i, v in enumerate(values)]
    layouts = [TRANSACTION_RECORD, USER_RECORD, (("id", "long"),)]
    df = spark.createDataFrame(rows, "i int, which int, value binary")
    found = {r.i: r for r in avro.decode_layouts(df, layouts, F.col("which"), start=0).collect()}
    for i, which, value in rows:
        *fields, end = decode_value(value, layouts[which], 0) if which is not None else (None,)
        assert found[i]["_avro_end"] == end
        if end is not None:
            for (name, _), want in zip(layouts[which], fields):
                assert found[i][name] == want or want != want
