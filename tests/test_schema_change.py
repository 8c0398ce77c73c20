"""Stored records under a changed definition, against the plain decoder."""

import json

import pytest

from avro_model import decode_value
from compare import spark_rows
from eventide.catalog import JOBS
from eventide.operators.schema_change import read_under
from eventide.operators.topics import Registry
from eventide.plans.records import PROPOSED_TRANSACTION
from eventide.schemas import RAW_RECORDS, REGISTRY_SCHEMAS, TRANSACTION_RECORD, USER_RECORD
from helpers import at


def test_every_stored_transaction(spark, data_root):
    source = f"{data_root}/sf0.01"
    accepted = {(r.kafka_partition, r.kafka_offset) for r in JOBS["decode_avro_transactions"](spark, source).collect()}
    want = {}
    for r in spark.read.parquet(f"{source}/raw_records.parquet").where("topic = 'transactions'").collect():
        if (r.kafka_partition, r.kafka_offset) in accepted:
            id_, amount, _, type_, country, user, _ = decode_value(bytes(r.value), TRANSACTION_RECORD)
            readable = country is not None
            values = (id_, amount, type_, country, user, "EUR") if readable else (None,) * 6
            want[(r.kafka_partition, r.kafka_offset, readable, *values)] = 1
    assert {row[2] for row in want} == {True, False}
    assert spark_rows(JOBS["transactions_under_new_schema"](spark, source)) == want


def test_records_of_an_older_definition_get_defaults(spark):
    def definition(*fields):
        return json.dumps({"type": "record", "name": "T", "fields": fields})

    old = definition({"name": "id", "type": "int"})
    new = definition({"name": "id", "type": "long"}, {"name": "note", "type": ["null", "string"], "default": None})
    registry = spark.createDataFrame(
        [(5, "transactions-value", 1, old), (6, "transactions-value", 2, new)], REGISTRY_SCHEMAS)
    # Made-up records: id 3 by the old definition, id 4 with the note "x" by the new one.
    values = [bytes.fromhex("0000000005" "06"), bytes.fromhex("0000000006" "08" "0202" "78")]
    # The old id is an int, the new one a long, so each record is read with its own registry.
    for value, note, schema_id, written in ((values[0], None, 5, old), (values[1], "x", 6, new)):
        raw = spark.createDataFrame([("transactions", 0, 0, at(0), None, value)], RAW_RECORDS)
        only = Registry(registry.where(f"schema_id = {schema_id}"))
        (row,) = read_under(raw, only, "transactions", new).collect()
        assert (row.readable, row.id, row.note) == (True, 3 if written is old else 4, note)


def test_a_new_field_needs_a_default(spark, data_root):
    changed = json.loads(PROPOSED_TRANSACTION)
    del changed["fields"][-1]["default"]
    with pytest.raises(ValueError, match="currency"):
        JOBS["transactions_under_new_schema"](spark, f"{data_root}/sf0.001", json.dumps(changed))


def test_quarantined_records_are_tested_again(spark, data_root, scratch):
    """Against the reasons that the plain decoder gives with the added schemas."""
    source = f"{data_root}/sf0.01"
    first = {(r.topic, r.kafka_partition, r.kafka_offset): r.reason
             for r in JOBS["record_decode_rejects"](spark, source).collect()}
    values = {(r.topic, r.kafka_partition, r.kafka_offset): r.value
              for r in spark.read.parquet(f"{source}/raw_records.parquet").where("value is not null").collect()}
    for _ in range(2):  # the second run adds nothing
        found = JOBS["replay_quarantined_records"](spark, source, f"{scratch}/replayed").collect()
        assert {(r.topic, r.kafka_partition, r.kafka_offset): r.reason for r in found} == first
        recovered = [r for r in found if r.new_reason is None]
        landed = sum(spark.read.parquet(f"{scratch}/replayed/{name}").count() for name in ("transactions", "users"))
        assert recovered and landed == len(recovered)
        assert spark.read.parquet(f"{scratch}/replayed/quarantine").count() == len(first) - landed
    for r in found:
        schema_id = int.from_bytes((values.get((r.topic, r.kafka_partition, r.kafka_offset)) or bytes(5))[1:5], "big")
        if r.reason == "unknown_schema" and (r.topic, schema_id) == ("transactions", 42):
            assert r.new_reason == "schema_mismatch"
        elif r.new_reason is None:
            layout = TRANSACTION_RECORD if r.topic == "transactions" else USER_RECORD
            assert r.id == decode_value(bytes(values[(r.topic, r.kafka_partition, r.kafka_offset)]), layout)[0]
        elif r.reason != "unknown_schema":
            assert r.new_reason == r.reason
