"""Readers of the landed topic tables, always with an explicit schema.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_log")


def user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_lines")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_records")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_schemas")


def alert_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_checks")


def token_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_checks")
