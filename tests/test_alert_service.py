"""The alert service on raw topics equals the batch operators, however the topics are cut."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from eventide.operators import topics as T
from eventide.operators.alerts import alerts
from eventide.operators.lateness import late_flags
from eventide.plans.records import alert_records
from eventide.sources import tables
from eventide.streaming.common import read_batches
from eventide.streaming.service import alert_service_stream


@pytest.fixture(scope="module")
def expected(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    registry = T.Registry(tables.registry(spark, data_dir))
    raw = tables.read_table(spark, data_dir, "service_records")
    in_time = late_flags(T.decoded_transactions(raw, registry)).where(~F.col("late"))
    published = T.decoded_users(raw, registry, ["users"]).select(F.col("id").alias("user_id"))
    users = published.union(T.users_from_rekeyed(raw, registry).select("user_id")).distinct()
    return spark_rows(alert_records(alerts(in_time, None, users=users), registry).select(
        "kafka_partition", "kafka_offset", "user_id", "transaction_id", "key", "value"))


def test_one_batch_and_a_restart(spark, data_root, scratch, expected):
    assert expected
    for _ in range(2):  # the second run finds nothing new
        assert spark_rows(alert_service_stream(spark, f"{data_root}/sf0.001", f"{scratch}/service")) == expected


def test_several_batches(spark, data_root, scratch, expected):
    source = f"{data_root}/sf0.001"
    raw = tables.read_table(spark, source, "service_records")
    middle = raw.agg(F.percentile_approx("kafka_offset", 0.5)).first()[0]
    tables.registry(spark, source).write.parquet(f"{scratch}/registry_schemas.parquet")
    for part in (raw.where(F.col("kafka_offset") < middle), raw.where(F.col("kafka_offset") >= middle)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/service_records.parquet")
    got = alert_service_stream(spark, scratch, f"{scratch}/service", max_files_per_trigger=1)
    assert spark_rows(got) == expected
    quarantined = read_batches(spark, f"{scratch}/service/quarantine").count()
    registry = T.Registry(tables.registry(spark, source))
    assert quarantined == T.rejects(raw, registry, ["transactions", "users", "users_rekeyed"]).count()
