"""Fitting landed rows to the declared Transaction, User and Alert records.

Each function keeps every row and adds ``reason``: the first required field
without a default that is missing, or null for a row that conforms. Nothing
is trimmed, re-cased or checked for its format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.schemas import TRANSACTION_AMOUNT_DEFAULT


def conform_transactions(txn: DataFrame) -> DataFrame:
    """Fill the amount default and name the first missing required field.

    ``amount_defaulted`` marks a null amount replaced by its default;
    ``reason`` is ``missing_outgoing`` or ``missing_type`` for rows lacking a
    required field with no default, else null.
    """
    return txn.select(
        "kafka_partition", "kafka_offset", "ts", "id",
        F.coalesce(F.col("amount"), F.lit(TRANSACTION_AMOUNT_DEFAULT)).alias("amount"),
        "outgoing", "type", "country", "user_id",
        F.col("amount").isNull().alias("amount_defaulted"),
        F.when(F.col("outgoing").isNull(), F.lit("missing_outgoing"))
        .when(F.col("type").isNull(), F.lit("missing_type")).alias("reason"),
    )


def conform_users(user_log: DataFrame) -> DataFrame:
    """User changes with the fields of their profile; a null profile is a delete and conforms."""
    is_delete = F.col("profile").isNull()
    return user_log.select(
        "kafka_partition", "kafka_offset", "ts", "user_id",
        is_delete.alias("is_delete"),
        "profile.id", "profile.email", "profile.phone_number",
        F.when(~is_delete & F.col("profile.id").isNull(), F.lit("missing_id")).alias("reason"),
    )


def conform_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows by ``check_id``; all four fields of an alert are required."""
    fields = ["user_id", "transaction_id", "code", "message"]
    missing = [F.when(F.col(f).isNull(), F.lit(f"missing_{f}")) for f in fields]
    return alerts.select("check_id", *fields, F.coalesce(*missing).alias("reason"))
