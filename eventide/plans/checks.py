"""Output checks and acceptance runs for the alert job and the splitter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.config import ALERT_CODE, ALERT_MESSAGE
from eventide.operators import checks as C
from eventide.operators.alerts import alerts
from eventide.sources import tables
from eventide.sources.sinks import append_topic
from eventide.session import work_dir
from eventide.plans.splitter import split_values, split_records
from eventide.operators.records import records_once

ALERT_TUPLE = ["user_id", "transaction_id", "code", "message"]
TOKEN_PAIR = ["key", "token"]

# What a failed check says: the caller's text by assertion, else the standard one.
FAILURE_MESSAGES = {"absent": "Forbidden record found"}
STANDARD_FAILURE = "Key-Value pair does not match"


def _alert_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts(tables.txn_log(spark, data_dir), tables.user_log(spark, data_dir))


def expect_alerts_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected alerts that the alert output lacks."""
    checks = tables.alert_checks(spark, data_dir).where(F.col("polarity") == "present")
    return C.expect_present(checks, _alert_output(spark, data_dir), ALERT_TUPLE).select(
        "check_id", "suite", "user_id", "transaction_id")


def expect_alerts_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden alerts that the alert output contains, with how often."""
    checks = tables.alert_checks(spark, data_dir).where(F.col("polarity") == "absent")
    return C.expect_absent(checks, _alert_output(spark, data_dir), ALERT_TUPLE).select(
        "check_id", "suite", "user_id", "transaction_id", "n_matches")


def _alert_conditions(output: DataFrame) -> DataFrame:
    conditions = [
        ("code_is_12", "all", F.col("code") == F.lit(ALERT_CODE)),
        ("message_fixed", "all", F.col("message") == F.lit(ALERT_MESSAGE)),
        ("ids_present", "all", F.col("user_id").isNotNull() & F.col("transaction_id").isNotNull()),
        ("any_alert", "any", F.lit(True)),
    ]
    return C.expect_conditions(output, conditions)


def expect_alert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed conditions on the whole alert output, one verdict each."""
    return _alert_conditions(_alert_output(spark, data_dir))


def diff_alerts_against_golden(spark: SparkSession, data_dir: str, suite: str = "nightly") -> DataFrame:
    """Missing and unexpected alerts against the expected set of one suite."""
    golden = tables.alert_checks(spark, data_dir).where(
        (F.col("polarity") == "present") & (F.col("suite") == suite))
    return C.diff_sets(golden, _alert_output(spark, data_dir), ALERT_TUPLE)


def expect_tokens_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected (key, token) pairs that the splitter output lacks."""
    checks = tables.token_checks(spark, data_dir).where(F.col("polarity") == "present")
    return C.expect_present(checks, split_values(spark, data_dir), TOKEN_PAIR).select(
        "check_id", "suite", "key", "token")


def expect_tokens_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden (key, token) pairs that the splitter output contains."""
    checks = tables.token_checks(spark, data_dir).where(F.col("polarity") == "absent")
    return C.expect_absent(checks, split_values(spark, data_dir), TOKEN_PAIR).select(
        "check_id", "suite", "key", "token", "n_matches")


def diff_tokens_against_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset difference of expected and produced tokens for the keys under test."""
    golden = tables.token_checks(spark, data_dir).where(F.col("polarity") == "present").select(*TOKEN_PAIR)
    keys = golden.select("key").distinct()
    actual = split_values(spark, data_dir).alias("s").join(
        keys.alias("k"), F.col("s.key").eqNullSafe(F.col("k.key")), "left_semi").select(*TOKEN_PAIR)
    return C.diff_multisets(golden, actual, TOKEN_PAIR)


def _alert_run(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Run the alert job end to end; returns its captured output and the finding of each check."""
    append_topic(tables.user_log(spark, data_dir), f"{work}/users_rekeyed")
    append_topic(tables.txn_log(spark, data_dir), f"{work}/transactions")
    published_users = spark.read.schema(schemas.USER_LOG).parquet(f"{work}/users_rekeyed")
    published_txn = spark.read.schema(schemas.TXN_LOG).parquet(f"{work}/transactions")
    append_topic(alerts(published_txn, published_users), f"{work}/alerts")
    captured = spark.read.parquet(f"{work}/alerts")
    label = F.concat(F.lit("alert user="), F.coalesce(F.col("user_id").cast("string"), F.lit("null")),
                     F.lit(" transaction="), F.col("transaction_id").cast("string"))
    findings = C.polarity_findings(tables.alert_checks(spark, data_dir), captured, ALERT_TUPLE, label)
    findings.write.parquet(f"{work}/findings")
    return captured, spark.read.parquet(f"{work}/findings")


def _splitter_run(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Run the splitter end to end; returns the finding of each check."""
    append_topic(tables.text_lines(spark, data_dir), f"{work}/splitter-input")
    published = spark.read.schema(schemas.TEXT_LINES).parquet(f"{work}/splitter-input")
    append_topic(split_records(records_once(published)), f"{work}/splitter-output")
    captured = spark.read.parquet(f"{work}/splitter-output")
    label = F.concat(F.lit("token key="), F.coalesce(F.col("key"), F.lit("null")),
                     F.lit(" token="), F.col("token"))
    findings = C.polarity_findings(tables.token_checks(spark, data_dir), captured, TOKEN_PAIR, label)
    findings.write.parquet(f"{work}/findings")
    return spark.read.parquet(f"{work}/findings")


def acceptance_alert_scenario(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """End-to-end acceptance run of the alert job, with a verdict per suite.

    Users are published before transactions to input topic folders, the alert
    job runs over the published topics to completion and appends to the
    alerts topic, the alerts topic is captured from its beginning, and the
    per-check findings (with a message) are written before the verdicts.
    """
    return C.suite_verdicts(_alert_run(spark, data_dir, work or work_dir(spark, "acceptance-alerts"))[1])


def acceptance_splitter_scenario(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """End-to-end acceptance run of the splitter, with a verdict per suite."""
    return C.suite_verdicts(_splitter_run(spark, data_dir, work or work_dir(spark, "acceptance-splitter")))


def acceptance_failure_report(spark: SparkSession, data_dir: str, work: str | None = None,
                              messages: dict[str, str] | None = None) -> DataFrame:
    """Failed checks of the acceptance runs of both services, each with a message for its reader.

    ``messages`` holds the caller's text by assertion (``present``, ``absent``
    or ``condition``); an assertion without one gets the standard message.
    """
    work = work or work_dir(spark, "acceptance-failures")
    texts = FAILURE_MESSAGES if messages is None else messages
    captured, findings = _alert_run(spark, data_dir, f"{work}/alerts")

    def failures(rows: DataFrame, service: str, name: str, assertion: Column, suite: Column) -> DataFrame:
        return rows.where(~F.col("passed")).select(
            F.lit(service).alias("service"), F.col(name).cast("string").alias("check_name"),
            assertion.alias("assertion"), suite.alias("suite"))

    failed = (
        failures(findings, "alerts", "check_id", F.col("polarity"), F.col("suite"))
        .unionByName(failures(_alert_conditions(captured), "alerts", "condition", F.lit("condition"),
                              F.lit(None).cast("string")))
        .unionByName(failures(_splitter_run(spark, data_dir, f"{work}/splitter"), "splitter", "check_id",
                              F.col("polarity"), F.col("suite"))))
    own = [F.when(F.col("assertion") == assertion, F.lit(text)) for assertion, text in texts.items()]
    return failed.withColumn("message", F.coalesce(*own, F.lit(STANDARD_FAILURE)))
