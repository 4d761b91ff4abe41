"""Merge the status change feed into a stored job table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from twinledger.operators.batches import split_into_batches
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.tables import read_table


def latest_changes(changes: DataFrame, subject: str) -> DataFrame:
    """Return the ``changed_at``, ``change_seq`` and ``status`` of the latest change for each job or load.

    Changes are ordered by event time (nulls first), not by arrival order.
    ``changes`` may be a streaming DataFrame.
    """
    return (
        changes.filter(isnotnull(subject) & isnotnull("status"))
        .groupBy(subject)
        .agg(F.max(struct("changed_at", "change_seq", "status")).alias("latest"))
        .select(subject, "latest.*")
    )


def _change_order(changes: DataFrame) -> Column:
    return struct(changes["changed_at"], changes["change_seq"])


def merge_changes(jobs_table: StoredTable, changes: DataFrame) -> None:
    """Upsert the jobs whose latest change in the batch is newer than the stored one.

    This makes the merge idempotent: replaying a batch is a no-op.
    """
    stored_df = jobs_table.read()
    incoming_df = latest_changes(changes, "job_seq")
    merged_df = incoming_df.join(stored_df, "job_seq", "left").filter(
        _change_order(incoming_df) > _change_order(stored_df)
    )
    merged_df = merged_df.drop(
        stored_df["changed_at"], stored_df["change_seq"]
    ).withColumn("job_status", col("status"))
    jobs_table.upsert(merged_df.select(*stored_df.columns))


def open_job_store(snapshot_df: DataFrame, path: str) -> StoredTable:
    """Open the stored job table, initialising it from the snapshot if it does not exist."""
    jobs_table = StoredTable(snapshot_df.sparkSession, path, key=["job_seq"])
    if not jobs_table.exists():
        null_change_cols = {
            "change_seq": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
        jobs_table.replace(
            snapshot_df.withColumns(
                {"snapshot": struct("job_status"), **null_change_cols}
            )
        )
    return jobs_table


def job_status_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the status feed into the stored job table, and label each job as inserted, updated or unchanged."""
    path = f"{resolve_output_folder(spark, out_dir)}/tables/job_statuses"
    jobs_table = open_job_store(read_table(spark, data_dir, "opr_job"), path)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "opr_status_change"), "change_seq", batches
    ):
        merge_changes(jobs_table, batch_df)
    action = (
        when(isnull("snapshot"), "inserted")
        .when(col("job_status").eqNullSafe(col("snapshot.job_status")), "unchanged")
        .otherwise("updated")
    )
    return jobs_table.read().select(
        "job_seq",
        "bsp_code",
        "job_status",
        "change_seq",
        "changed_at",
        action.alias("action"),
    )
