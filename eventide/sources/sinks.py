"""Writers for topic folders and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_topic(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append records to a topic: a Kafka topic (``fmt="kafka"``) or a folder of files."""
    writer = df.write.mode("append").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite writes to a staging folder and swaps each
    partition in at commit, so a rerun after a failure converges to the same
    table.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (no header, no quoting) to a new folder."""
    lines.select(column).write.text(path)
