"""Late records under per-partition stream time.

Stream time at a record is the greatest ts seen in its kafka partition up to
and including that record, in offset order. A record is late when its window
ended ``grace`` or more before that stream time.

A running maximum over a whole partition would put every record of a kafka
partition into one task. Instead offsets are cut into blocks: the maximum of
each block is a small partial aggregate, a prefix maximum over the block
maxima gives each block the stream time carried in from earlier blocks, and
the running maximum is then taken inside each block in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import GRACE_MICROS, WINDOW_MICROS
from eventide.functions.windows import shift, window_start

# Offsets per block of the parallel running maximum: what one task sorts at least.
# Small enough that the blocks of one micro-batch fill all tasks evenly.
DEFAULT_BLOCK = 1 << 14


def with_stream_time(records: DataFrame, block: int = DEFAULT_BLOCK,
                     initial: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time`` (running max ts per kafka partition in offset order) and ``_blk``.

    ``initial`` (kafka_partition, stream_time) carries stream time in from
    earlier input, as a stream does between micro-batches.
    """
    blk = records.withColumn("_blk", F.floor(F.col("kafka_offset") / F.lit(block)))
    block_max = blk.groupBy("kafka_partition", "_blk").agg(F.max("ts").alias("_bmax"))
    if initial is not None:
        seed = initial.groupBy("kafka_partition").agg(F.max("stream_time").alias("_bmax")).withColumn(
            "_blk", F.lit(-1).cast("long"))
        block_max = block_max.unionByName(seed)
    before = Window.partitionBy("kafka_partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("kafka_partition", "_blk", F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy("kafka_partition", "_blk").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, 0)
    # The window below partitions by (kafka_partition, _blk) anyway, so this
    # join shares its shuffle; the block table has one row per block.
    return blk.join(carry, ["kafka_partition", "_blk"], "left").withColumn(
        "stream_time", F.greatest(F.max("ts").over(within), F.col("_carry"))
    ).drop("_carry")


def late_flags(records: DataFrame, grace_micros: int = GRACE_MICROS,
               width_micros: int = WINDOW_MICROS, block: int = DEFAULT_BLOCK,
               initial: DataFrame | None = None) -> DataFrame:
    """Every record once, with window_end, stream_time and a ``late`` flag."""
    timed = with_stream_time(records, block, initial)
    once = timed.dropDuplicates(["kafka_partition", "_blk", "kafka_offset"]).drop("_blk")
    return flag_late(once, grace_micros, width_micros)


def flag_late(timed: DataFrame, grace_micros: int = GRACE_MICROS, width_micros: int = WINDOW_MICROS) -> DataFrame:
    """Records that have their ``stream_time``, copies included, with window_end and a ``late`` flag."""
    end = shift(window_start("ts", width_micros), width_micros)
    return timed.withColumn("window_end", end).withColumn(
        "late", F.col("window_end") <= shift("stream_time", -grace_micros))
