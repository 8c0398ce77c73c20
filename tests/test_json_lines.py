"""Keyed JSON lines: every reject reason, and export/load round trips."""

import json

from pyspark.sql import functions as F

from eventide.sources.json_lines import TRANSACTION_FIELDS, USER_FIELDS, format_keyed_line, parse_keyed_lines

# Made-up lines of a transactions file, one per outcome.
TXN_LINES = [
    ('7:{"id":7,"amount":2.5,"outgoing":true,"type":"w","country":{"string":"PL"},"userId":null}', None),
    ('8:{"id":8,"amount":3,"outgoing":false,"type":"x","country":null,"userId":{"long":5},"extra":1}\r', None),
    (" 9 :{\"id\":9,\"amount\":1e2,\"outgoing\":true,\"type\":\"ż\",\"country\":null,\"userId\":null}", None),
    ('1:{"id":1,"amount":1,"outgoing":true,"type":"w","country":null,"userId":null,"x":1,"x":{"y":1,"y":2}}', None),
    ("", "blank"),
    ("\r", "blank"),
    ('no separator here', "no_separator"),
    ('x1:{"id":1}', "bad_key"),
    ('99999999999999999999:{"id":1}', "bad_key"),
    ('﻿1:{"id":1}', "bad_key"),
    ('1:{"id":1,', "bad_json"),
    ('1:{"id":1} x', "bad_json"),
    ('1:[1]', "bad_json"),
    ('1:{"id":1,"outgoing":true,"type":"w","country":null,"userId":null}', "schema_mismatch"),
    ('1:{"id":1,"amount":1,"outgoing":true,"type":"w","country":"PL","userId":null}', "schema_mismatch"),
    ('1:{"id":1.5,"amount":1,"outgoing":true,"type":"w","country":null,"userId":null}', "schema_mismatch"),
    ('1:{"id":1,"amount":1,"outgoing":"yes","type":"w","country":null,"userId":null}', "schema_mismatch"),
    ('1:{"id":1,"amount":1,"outgoing":true,"type":5,"country":null,"userId":null}', "schema_mismatch"),
    ('1:{"id":1,"amount":1,"outgoing":true,"type":"w","country":{"string":"PL","x":1},"userId":null}',
     "schema_mismatch"),
]


def test_transaction_line_reasons(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TXN_LINES)], "line_no long, line string")
    got = {r.line_no: r.reason for r in parse_keyed_lines(df, TRANSACTION_FIELDS).collect()}
    assert got == {i: want for i, (_, want) in enumerate(TXN_LINES)}
    loaded = parse_keyed_lines(df, TRANSACTION_FIELDS).where(F.col("reason").isNull()).orderBy("line_no").collect()
    assert [(r.key, r.id, r.amount, r.country, r.user_id, r.type) for r in loaded] == [
        (7, 7, 2.5, "PL", None, "w"), (8, 8, 3.0, None, 5, "x"), (9, 9, 100.0, None, None, "ż"),
        (1, 1, 1.0, None, None, "w")]


def test_user_lines_round_trip(spark):
    # Made-up users with quotes, line breaks, spaces and non-ASCII text.
    users = [(1, 'a"b@x.test', None), (2, None, "+48 1\n2"), (-3, " ż@x.test ", " "), (4, "", "")]
    df = spark.createDataFrame(users, "user_id bigint, email string, phone_number string")
    lines = df.select(format_keyed_line(F.col("user_id"), [
        ("id", F.col("user_id"), "long"), ("email", F.col("email"), "?string"),
        ("phoneNumber", F.col("phone_number"), "?string")]).alias("line"))
    for r in lines.collect():
        key, _, body = r.line.partition(":")
        assert set(json.loads(body)) == {"id", "email", "phoneNumber"}
    parsed = parse_keyed_lines(lines, USER_FIELDS)
    assert sorted((r.key, r.id, r.email, r.phone_number, r.reason) for r in parsed.collect()) == sorted(
        (u, u, e, p, None) for u, e, p in users)


def test_loaders_and_rejects_cover_every_line(spark, data_root):
    from eventide.catalog import JOBS

    for folder in ("sf0.1", "odd"):
        d = f"{data_root}/{folder}"
        total = spark.read.parquet(f"{d}/json_lines.parquet").count()
        loaded = JOBS["load_users_json_lines"](spark, d).count() + JOBS["load_transactions_json_lines"](spark, d).count()
        assert loaded + JOBS["json_line_rejects"](spark, d).count() == total
