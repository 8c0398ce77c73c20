"""Record identity and keying.

A record is identified by (kafka_partition, kafka_offset); a row read twice
is a copy with all columns equal and counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.windows import window_start

RECORD_ID = ["kafka_partition", "kafka_offset"]


def records_once(df: DataFrame, cluster: Sequence[str] | None = None) -> DataFrame:
    """Drop copies of a record.

    With ``cluster`` the rows are first hash-partitioned on those columns
    (which must be equal across copies, such as user and window), so the
    de-duplication and any later grouping on the same columns share one
    shuffle. Without it the shuffle is on the record id.
    """
    if cluster:
        cols = list(cluster)
        return df.repartition(*cols).dropDuplicates(cols + RECORD_ID)
    return df.dropDuplicates(RECORD_ID)


def keyed_transactions(txn: DataFrame, with_null_users: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Transactions re-keyed by user, with their 15-minute window.

    Records with a null user key form no group and are dropped, unless
    ``with_null_users`` keeps them for reports that list every record.
    """
    df = txn if with_null_users else txn.where(F.col("user_id").isNotNull())
    return df.select(
        "kafka_partition",
        "kafka_offset",
        "user_id",
        F.col("id").alias("transaction_id"),
        "country",
        "ts",
        window_start("ts").alias("window_start"),
        *extra,
    )
