"""Cases in which values, ids or empty results are easily lost."""

import datetime as dt
import struct
from pathlib import Path

from pyspark.sql import functions as F

from eventide.functions import avro
from eventide.operators.tables import users_snapshot
from eventide.operators.windows import multi_country, window_lists
from eventide.plans.alerts import transaction_alerts, transaction_alerts_backfill
from eventide.plans.json_lines import semi_manual_alert_run
from eventide.plans.records import rekey_users_stage
from eventide.sources.json_lines import USER_FIELDS, parse_keyed_lines
from eventide.streaming import alerts as alert_streams
from eventide.streaming.common import read_batches, write_batch
from helpers import at, txn_table, user_table


def zigzag(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def test_decoding_keeps_large_longs_and_nan(spark):
    layout = (("a", "?long"), ("b", "double"))
    longs = [2**63 - 1, None, 9007199254740993]
    values = [(b"\0" if a is None else b"\2" + zigzag(a)) + struct.pack("<d", float("nan")) for a in longs]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary").coalesce(1)
    rows = avro.decode_layouts(df, [layout], F.lit(0), start=0).orderBy("i").collect()
    assert [r.a for r in rows] == longs
    assert all(r.b is not None and r.b != r.b for r in rows)


def test_key_with_line_break_is_no_number(spark):
    # Made-up user lines.
    body = '{"id":1,"email":null,"phoneNumber":null}'
    df = spark.createDataFrame([("12\n:" + body,), ("12:" + body,)], "line string")
    assert {r.key for r in parse_keyed_lines(df, USER_FIELDS).collect()} == {None, 12}


def test_batches_that_are_all_empty_can_be_read(spark, scratch):
    write_batch(spark.range(0).withColumn("x", F.lit("a")), f"{scratch}/t", 0)
    df = read_batches(spark, f"{scratch}/t")
    assert df.columns == ["id", "x", "_batch"] and df.count() == 0


def test_hot_window_lists_records_once(spark):
    df = spark.range(100_000).selectExpr(
        "1L user_id", "timestamp'2026-03-02 00:00:00' window_start", "timestamp'2026-03-02 00:01:00' ts", "0 kafka_partition",
        "id div 2 kafka_offset", "id div 2 transaction_id", "if(id div 2 = 7, 'b', 'a') country")
    assert len(window_lists(df).first()["items"]) == 50_000
    assert multi_country(df).first().n_records == 50_000


def test_snapshot_time_without_zone_is_utc(spark):
    log = spark.sql("""select 1L user_id, named_struct('id', 1L, 'email', 'e', 'phone_number', 'p') profile,
                       timestamp'2026-03-02 12:00:00' ts, 0 kafka_partition, 1L kafka_offset""")
    assert users_snapshot(log, dt.datetime(2026, 3, 2, 12)).count() == 1
    assert users_snapshot(log, dt.datetime(2026, 3, 2, 11, 59)).count() == 0


def test_backfill_removes_alerts_of_deleted_users(spark, scratch):
    def tables(profile: str) -> str:
        folder = f"{scratch}/{len(profile)}"
        spark.sql("""select id, 1.0D amount, true outgoing, 'fee' type, if(id = 1, 'PL', 'DE') country, 5L user_id,
                     timestamp'2026-03-06 10:00:00' ts, 0 kafka_partition, id kafka_offset from range(1, 3)
                     """).write.parquet(f"{folder}/txn_log.parquet")
        spark.sql(f"""select 5L user_id, {profile} profile, timestamp'2026-03-01 10:00:00' ts, 0 kafka_partition,
                      1L kafka_offset""").write.parquet(f"{folder}/user_log.parquet")
        return folder

    known = tables("named_struct('id', 5L, 'email', 'e', 'phone_number', 'p')")
    deleted = tables("cast(null as struct<id:bigint,email:string,phone_number:string>)")
    table = f"{scratch}/alerts"
    assert transaction_alerts_backfill(spark, known, table_dir=table).count() == 2
    assert transaction_alerts_backfill(spark, deleted, table_dir=table).count() == 0


def test_manual_run_takes_the_last_users_file_and_every_transaction(spark, scratch):
    # Made-up users and transactions.
    users = [("users-b", 1, '5:{"id":5,"email":{"string":"new"},"phoneNumber":null}'),
             ("users-a", 9, '5:{"id":5,"email":{"string":"old"},"phoneNumber":null}')]
    lines = [(f"transactions-{i}", 1, f'{i}:{{"id":{i},"amount":1.0,"outgoing":true,"type":"fee",'
              f'"country":{{"string":"{"PL" if i % 2 else "DE"}"}},"userId":{{"long":5}}}}') for i in range(40)]
    for name, rows in (("user_lines", users), ("json_lines", lines)):
        spark.createDataFrame(rows, "source_file string, line_no long, line string").write.parquet(f"{scratch}/{name}.parquet")
    found = semi_manual_alert_run(spark, scratch, f"{scratch}/run").collect()
    assert sorted(r.transaction_id for r in found) == list(range(40))
    assert {r.source_file for r in found} == {f"transactions-{i}" for i in range(40)}
    kept = spark.read.parquet(f"{scratch}/run/users_rekeyed").orderBy(F.desc("kafka_offset")).first()
    assert kept.profile.email == "new"


def landed(spark, folder, transactions):
    # Made-up transactions of one known user.
    txn_table(spark, transactions).write.parquet(f"{folder}/txn_log.parquet")
    user_table(spark, [(5, "e", at(0), 1)]).write.parquet(f"{folder}/user_log.parquet")
    return folder


def test_alerts_are_written_to_their_table(spark, scratch):
    data = landed(spark, f"{scratch}/in", [(1, 5, at(1), "PL"), (2, 5, at(2), "DE"), (3, 5, at(40), "DE")])
    found = transaction_alerts(spark, data, f"{scratch}/alerts")
    written = spark.read.parquet(f"{scratch}/alerts")
    assert sorted((r.user_id, r.transaction_id) for r in written.collect()) == [(5, 1), (5, 2)]
    assert written.columns == found.columns


def test_streams_without_a_flagged_window_are_empty_tables(spark, scratch):
    data = landed(spark, f"{scratch}/in", [(1, 5, at(1), "PL"), (2, 5, at(40), "DE")])
    for stream in ("transaction_alerts_stream", "transaction_alerts_update_stream", "alerts_incremental_upsert",
                   "alerts_stream_fresh_users"):
        found = getattr(alert_streams, stream)(spark, data, f"{scratch}/{stream}")
        assert "transaction_id" in found.columns and found.count() == 0, stream


def test_interrupted_publishing_resumes(spark, scratch):
    data = landed(spark, f"{scratch}/in", [(i, 5, at(i), "PL" if i % 2 else "DE") for i in range(12)])
    topic = f"{scratch}/out/_published"
    list(alert_streams.publish_slices(spark, data, topic, 3, 1))
    Path(topic, "slice-1", "_SUCCESS").unlink()  # as if the second slice had been broken off
    found = alert_streams.alerts_stream_fresh_users(spark, data, f"{scratch}/out", slices=3)
    assert {r.transaction_id for r in found.collect()} == set(range(12))
    assert len(list(Path(topic, "slice-0").glob("*.parquet"))) == 1


def test_each_key_partition_of_the_users_stage_is_one_file(spark, scratch, data_root):
    stage = rekey_users_stage(spark, f"{data_root}/sf0.01", scratch)
    folders = list(Path(scratch, "stage").glob("key_partition=*"))
    assert len(folders) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(len(list(x.glob("*.parquet"))) == 1 for x in folders)
    assert stage.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").isEmpty()
