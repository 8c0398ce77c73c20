"""Explicit schemas of the landed topic tables and of the three records.

Every reader passes one of these, so no job infers a schema from data.
"""

from pyspark.sql import types as T

_META = [
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
]

PROFILE = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("phone_number", T.StringType(), True),
])

TXN_LOG = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("outgoing", T.BooleanType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    *_META,
])

USER_LOG = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("profile", PROFILE, True),
    *_META,
])

TEXT_LINES = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    *_META,
])

JSON_LINES = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

RAW_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

REGISTRY_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.IntegerType(), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("version", T.IntegerType(), True),
    T.StructField("definition", T.StringType(), True),
])

ALERT_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType(), True),
    T.StructField("suite", T.StringType(), True),
    T.StructField("polarity", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("transaction_id", T.LongType(), True),
    T.StructField("code", T.LongType(), True),
    T.StructField("message", T.StringType(), True),
])

TOKEN_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType(), True),
    T.StructField("suite", T.StringType(), True),
    T.StructField("polarity", T.StringType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("token", T.StringType(), True),
])

TABLES = {
    "txn_log": TXN_LOG,
    "user_log": USER_LOG,
    "text_lines": TEXT_LINES,
    "json_lines": JSON_LINES,
    "user_lines": JSON_LINES,
    "raw_records": RAW_RECORDS,
    "service_records": RAW_RECORDS,
    "registry_schemas": REGISTRY_SCHEMAS,
    "alert_checks": ALERT_CHECKS,
    "token_checks": TOKEN_CHECKS,
}

# Record schemas as (name, kind) pairs in wire order. Kinds: "long", "double",
# "boolean", "string", and "?long" / "?string" for a union of null and the
# type, null branch first. These are the published User, Transaction and
# Alert records.
USER_RECORD = (("id", "long"), ("email", "?string"), ("phoneNumber", "?string"))
TRANSACTION_RECORD = (
    ("id", "long"),
    ("amount", "double"),
    ("outgoing", "boolean"),
    ("type", "string"),
    ("country", "?string"),
    ("userId", "?long"),
)
ALERT_RECORD = (("userId", "long"), ("transactionId", "long"), ("code", "long"), ("message", "string"))

# Default of Transaction.amount; the other fields with defaults are nullable
# and default to null.
TRANSACTION_AMOUNT_DEFAULT = 0.0
