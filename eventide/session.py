"""Session helpers: shared work folders, lineage cuts and checked broadcasts.

Jobs that write intermediate tables, checkpoints or stream state put them under
the folder the cluster names in ``spark.checkpoint.dir``: a shared file system
that survives the loss of any executor. Only a local session with no such
setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast limit used when the session sets none: the small side of a join is
# broadcast only if its measured size stays below this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows that one task sorts or groups, where a job sizes its tasks itself.
ROWS_PER_TASK = 250_000


def builder(app_name: str = "eventide", master: str | None = None):
    """A session builder with the settings the jobs assume (UTC, AQE)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the plans that are built, and the streams that are started, inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def times_as_numbers(spark: SparkSession):
    """Parquet files written inside hold times as plain numbers.

    Spark's default is an older 12-byte form, which is slower to write and has no
    statistics, so a reader that wants a span of time could skip nothing.
    """
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session; only a local session with no setting gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    path = tempfile.mkdtemp(prefix="eventide-ckpt-")
    sc.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventide-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    The written table cuts the lineage and survives executor loss, unlike a
    cached or locally checkpointed copy; unlike an eager ``checkpoint()`` it
    computes the data once, and the files give the planner real statistics.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with times_as_numbers(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_FIXED_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.DoubleType: 8, T.FloatType: 4, T.BooleanType: 1,
    T.TimestampType: 8, T.TimestampNTZType: 8, T.DateType: 4, T.ShortType: 2, T.ByteType: 1,
}


def _row_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, T.StructType):
        return 8 + sum(_row_bytes(f.dataType) for f in dtype.fields)
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(dtype, kind):
            return width + 8
    return 96  # strings, binaries, arrays: a generous average


def broadcast_limit(spark: SparkSession) -> int:
    """Spark's own limit in bytes if the session sets one (such as ``64MB``), 0 if broadcasts are off."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([a-z]*)\s*", str(raw).lower()).groups()
    power = "bkmgtp".index(unit[0]) if unit else 0
    return max(int(number) * 1024**power, 0)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int | None = None) -> DataFrame:
    """Join ``big`` with a side that is usually small, broadcasting it only when measured small.

    The small side is materialized once (which also cuts its lineage), its
    rows are counted, and it is broadcast only if rows times the estimated row
    width stay under the limit; otherwise Spark plans a shuffle join, with
    AQE splitting skewed partitions.
    """
    small = materialize(small, "join-side")
    limit = max_bytes if max_bytes is not None else broadcast_limit(big.sparkSession)
    if small.count() * _row_bytes(small.schema) <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int | None = None) -> int:
    """Partitions that hold ``rows`` in tasks of bounded size; not fewer than the session's shuffles have."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // (rows_per_task or ROWS_PER_TASK)))


def spread_keys(big: DataFrame, small: DataFrame, key: str, spread_by: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a column ``_part`` to join on as well.

    A key with more than ``ROWS_PER_TASK`` rows in ``big`` is dealt out over parts by
    the number in its column ``spread_by``, and ``small`` repeats its rows for each
    part. All other keys have part 0.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > ROWS_PER_TASK)
    parts = F.broadcast(materialize(counts.select(key, F.ceil(F.col("_n") / ROWS_PER_TASK).alias("_parts")), "frequent-keys"))
    n = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = big.join(parts, key, "left").withColumn("_part", F.pmod(F.coalesce(spread_by, F.lit(0)), n)).drop("_parts")
    repeated = small.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    return dealt, repeated.drop("_parts")
