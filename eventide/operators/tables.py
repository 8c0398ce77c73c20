"""Changelog tables: latest value per key, snapshots and as-of lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import WINDOW_MICROS
from eventide.functions.windows import window_start
from eventide.session import join_small


def latest_by_key(log: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Last ``value`` per ``key`` by the ``order`` columns, deletes (null values) included.

    ``max`` over a struct whose leading fields are the order keeps a null
    value when it is the latest, and aggregates partially before the
    shuffle, so a key with many versions costs no more than one row per task.
    """
    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))
    return (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(ordered).alias("_latest"))
        .select(key, F.col("_latest._value").alias(value))
    )


def current_users(user_log: DataFrame) -> DataFrame:
    """Current users table: the record with the greatest offset per user; tombstones delete."""
    latest = latest_by_key(user_log, "user_id", ["kafka_offset", "kafka_partition"], "profile")
    return latest.where(F.col("profile").isNotNull()).select(
        "user_id", F.col("profile.email").alias("email"), F.col("profile.phone_number").alias("phone_number")
    )


def users_snapshot(user_log: DataFrame, at) -> DataFrame:
    """The users table as it stood at record time ``at`` (latest by (ts, offset))."""
    if isinstance(at, dt.datetime) and at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)  # not the zone of the machine that plans the job
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    latest = latest_by_key(
        user_log.where(F.col("ts") <= at_col), "user_id", ["ts", "kafka_offset"], "profile"
    )
    return latest.where(F.col("profile").isNotNull()).select(
        "user_id", F.col("profile.email").alias("email"), F.col("profile.phone_number").alias("phone_number")
    )


def without_deleted_users(user_log: DataFrame) -> DataFrame:
    """The changelog without the records that come before their user's last delete.

    Offsets decide. The last delete itself stays, so the current users table
    is the same before and after.
    """
    deletes = user_log.where(F.col("profile").isNull()).groupBy("user_id").agg(F.max("kafka_offset").alias("_deleted"))
    kept = F.col("_deleted").isNull() | (F.col("kafka_offset") >= F.col("_deleted"))
    return join_small(user_log, deletes, "user_id", "left").where(kept).select(*user_log.columns)


def asof_versions(user_log: DataFrame) -> DataFrame:
    """User versions for as-of lookups: key, time, offset and the (nullable) profile."""
    return user_log.where(F.col("user_id").isNotNull()).select(
        "user_id", "ts", "kafka_offset", "profile"
    )


def asof_join(left: DataFrame, versions: DataFrame, key: str = "user_id", ts: str = "ts",
              bucket_micros: int = WINDOW_MICROS) -> DataFrame:
    """Attach to each left row the version of its key current at the row's time.

    The version is the one with the greatest (ts, kafka_offset) among versions
    of the key with ts at or before the row's time (a version at the same
    instant comes first). It is returned as column ``version`` =
    struct(ts, kafka_offset, profile), null when no version exists; a
    delete gives a version with a null profile.

    The work is split by key *and* time bucket, so a key holding a large
    share of the rows spreads over many tasks:

    1. For every (key, bucket) with left rows, the version current just
       before the bucket starts is found from the latest version of each
       bucket and bucket probes, partitioned by key. That side holds at most
       one version and one probe per bucket: bounded by the time span, not
       by the data volume.
    2. Left rows, the versions inside their bucket and that carried-in
       version are sorted per (key, bucket), and the latest version up to
       each row is taken.
    """
    vcols = versions.select(
        F.col(key), F.col("ts").alias("_t"), F.col("kafka_offset").alias("_o"),
        F.struct(F.col("ts"), F.col("kafka_offset"), F.col("profile")).alias("_ver"),
    )
    lrows = left.withColumn("_b", window_start(ts, bucket_micros))
    probes = lrows.select(key, "_b").distinct()

    ver_type = vcols.schema["_ver"].dataType
    # The latest version inside each (key, bucket), a partial aggregate: the
    # carry-in window below then sees at most one version row per bucket of a
    # key, however many versions the key has.
    per_bucket = (vcols.groupBy(key, window_start("_t", bucket_micros).alias("_vb"))
                  .agg(F.max(F.struct("_t", "_o", "_ver")).alias("_m"))
                  .select(key, F.col("_m._t").alias("_t"), F.col("_m._o").alias("_o"), F.col("_m._ver").alias("_ver")))
    carry_input = per_bucket.select(key, "_t", F.lit(1).alias("_side"), "_o", "_ver", F.lit(None).cast("timestamp").alias("_b")).unionByName(
        probes.select(key, F.col("_b").alias("_t"), F.lit(0).alias("_side"), F.lit(None).cast("long").alias("_o"),
                      F.lit(None).cast(ver_type).alias("_ver"), "_b")
    )
    by_key = Window.partitionBy(key).orderBy("_t", "_side", "_o").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        carry_input.withColumn("_cur", F.last("_ver", ignorenulls=True).over(by_key))
        .where(F.col("_side") == 0)
        .select(key, "_b", F.col("_cur").alias("_ver"))
        .where(F.col("_ver").isNotNull())
    )

    in_bucket = (
        vcols.withColumn("_b", window_start("_t", bucket_micros))
        .join(probes, [key, "_b"], "left_semi")
    )
    payload = [c for c in left.columns]
    rows = lrows.select(key, "_b", F.col(ts).alias("_t"), F.lit(2).alias("_side"),
                        F.lit(None).cast("long").alias("_o"),
                        F.struct(*[F.col(c) for c in payload]).alias("_row"))
    merged = (
        rows.unionByName(in_bucket.select(key, "_b", "_t", F.lit(1).alias("_side"), "_o", "_ver"),
                         allowMissingColumns=True)
        .unionByName(carried.select(key, "_b", F.col("_b").alias("_t"), F.lit(0).alias("_side"),
                                    F.lit(None).cast("long").alias("_o"), "_ver"),
                     allowMissingColumns=True)
    )
    by_bucket = Window.partitionBy(key, "_b").orderBy("_t", "_side", "_o").rowsBetween(
        Window.unboundedPreceding, 0)
    return (
        merged.withColumn("version", F.last("_ver", ignorenulls=True).over(by_bucket))
        .where(F.col("_side") == 2)
        .select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in payload],
                "version", "_b")
    )
