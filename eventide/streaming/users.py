"""The users table kept current from the users changelog read as a stream.

The table is a log of changes: a micro-batch appends, under its batch id, the
last record that it holds of each user (a delete has a null profile), so a re-run
of a batch replaces its own rows. Readers take the latest row of each user by
offset, whatever the order of the batches. ``compact`` writes the latest rows
alone into a new table, which the next run can go on with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.tables import latest_by_key
from eventide.session import work_dir
from eventide.streaming.common import read_batches, read_stream, run_to_completion, write_batch


def _latest(changes: DataFrame) -> DataFrame:
    """The last change of each user: user_id, kafka_offset, kafka_partition, profile."""
    row = F.struct("kafka_offset", "kafka_partition", "profile")
    return latest_by_key(changes.withColumn("_change", row), "user_id", ["_change"], "_change").select("user_id", "_change.*")


def upsert_users(spark: SparkSession, table: str, changes: DataFrame, batch_id: int) -> None:
    """Append what ``changes`` of the users changelog leave of each user."""
    write_batch(_latest(changes), table, batch_id)


def compact(spark: SparkSession, table: str, into: str) -> None:
    """Write the latest change of each user to the new table ``into``, as its batch -1."""
    changes = read_batches(spark, table)
    if changes is not None:
        write_batch(_latest(changes), into, -1)


def current_users_of(spark: SparkSession, table: str) -> DataFrame:
    """Live users of the table: user_id, email, phone_number."""
    changes = read_batches(spark, table)
    if changes is None:
        return spark.createDataFrame([], "user_id bigint, email string, phone_number string")
    return _latest(changes).where(F.col("profile").isNotNull()).select(
        "user_id", F.col("profile.email").alias("email"), F.col("profile.phone_number").alias("phone_number"))


def run_users_table(spark: SparkSession, data_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Keep ``<out_dir>/users`` current from the user_log stream; returns the table path."""
    table = f"{out_dir}/users"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_users(spark, table, batch, batch_id)

    stream = read_stream(spark, data_dir, "user_log", max_files_per_trigger)
    run_to_completion(stream, "users-table", f"{out_dir}/_users_checkpoint", handle)
    return table


def users_table_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the users table stream to completion and return the live users."""
    out = out_dir or work_dir(spark, "users-stream")
    table = run_users_table(spark, data_dir, out)
    return current_users_of(spark, table)
