"""Splitter jobs: keyed strings in, one record per comma-separated token out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import SPLIT_SEPARATOR
from eventide.functions.split import java_split
from eventide.operators.records import records_once
from eventide.sources import tables


def split_records(lines: DataFrame, sep: str = SPLIT_SEPARATOR, value: str = "value",
                  keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """One row per token of each non-null value, with its 0-based position; key copied.

    A narrow, shuffle-free projection and generator.
    """
    return lines.where(F.col(value).isNotNull()).select(
        *keep, "key", F.posexplode(java_split(value, sep)).alias("position", "token")
    ).select(*keep, F.col("position").cast("int").alias("position"), "key", "token")


def split_values(spark: SparkSession, data_dir: str, sep: str = SPLIT_SEPARATOR) -> DataFrame:
    """Split every splitter-input record (once each) on commas by Java's rules."""
    lines = records_once(tables.text_lines(spark, data_dir))
    return split_records(lines, sep)


def splitter_file_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        sep: str = SPLIT_SEPARATOR) -> DataFrame:
    """Split text files line by line, as the manual test feeds a file: unkeyed lines in, tokens out.

    The files are built from the splitter input (one record per line, line
    breaks inside a value replaced by spaces) and read back with the text
    reader, not as CSV, so quotes and commas stay part of the tokens. Spark's
    text writer ends every line, the last included, with a newline; the line
    reader yields the same lines as from a file without the final newline.
    """
    from eventide.session import work_dir
    from eventide.sources.sinks import write_text

    target = out_dir or work_dir(spark, "splitter-files")
    lines = records_once(tables.text_lines(spark, data_dir)).where(F.col("value").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.regexp_replace("value", "[\\r\\n]", " ").alias("line"))
    write_text(lines, target)
    from eventide.sources.topics import read_text_lines

    read_back = read_text_lines(spark, target)
    tokens = read_back.select("key", F.posexplode(java_split("value", sep)).alias("position", "token"))
    return tokens.select("key", "token", F.col("position").cast("int").alias("position"))
