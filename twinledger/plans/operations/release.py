"""Reset the schedule of a restored system and release its jobs day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from twinledger.functions.time import start_of_day
from twinledger.plans.operations.status import JOBS, NETFARE, is_net_fare, is_regular
from twinledger.scope import FULL_SCOPE, Scope
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.tables import filter_by_source_table, read_table

# Net-fare jobs are released first because the other jobs depend on their results.
WAVES = {NETFARE: is_net_fare, JOBS: is_regular}


def _is_scheduled() -> Column:
    return col("job_status") == "SCHEDULED"


def reset_jobs(jobs_df: DataFrame) -> DataFrame:
    """Set the reset flag on every scheduled job so that the system's scheduler picks it up again."""
    return jobs_df.withColumn(
        "quartz_reseted", when(_is_scheduled(), "1").otherwise(col("quartz_reseted"))
    )


def reset_channels(setup_df: DataFrame) -> DataFrame:
    """Return the input channels with their next scan time cleared, so that each is scanned immediately."""
    null_scan_time = lit(None).cast("timestamp_ntz").alias("next_scan_time")
    return filter_by_source_table(setup_df, "inputchannel").select(
        "bsp_code", "channel_code", null_scan_time
    )


def release_wave(jobs_df: DataFrame, wave: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Reschedule a wave's scheduled jobs to the start of their day, and tag them with the ``wave``."""
    has_market_and_start = isnotnull("bsp_code") & isnotnull("expected_starttime")
    should_release = (
        _is_scheduled()
        & has_market_and_start
        & WAVES[wave]()
        & scope.covers(moment="expected_starttime")
    )
    updates = {
        "expected_starttime": start_of_day("expected_starttime"),
        "wave": lit(wave),
    }
    return jobs_df.withColumns(
        {
            name: when(should_release, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def reset_schedule(spark: SparkSession, data_dir: str, out_dir: str) -> StoredTable:
    """Reset and store the input channels and jobs. Jobs released by an earlier run stay released."""
    channels_df = reset_channels(read_table(spark, data_dir, "ref_setup"))
    StoredTable(spark, f"{out_dir}/tables/input_channels").replace(channels_df)

    schedule_table = StoredTable(spark, f"{out_dir}/tables/job_schedule")
    jobs_df = read_table(spark, data_dir, "opr_job")
    if schedule_table.exists():
        released_df = schedule_table.read().dropna(subset="wave")
        released_df = released_df.select(
            "job_seq", "wave", col("expected_starttime").alias("released_for")
        )
        jobs_df = jobs_df.join(released_df, "job_seq", "left")
        jobs_df = jobs_df.withColumn(
            "expected_starttime", coalesce("released_for", "expected_starttime")
        )
        jobs_df = jobs_df.drop("released_for")
    else:
        jobs_df = jobs_df.withColumn("wave", lit(None).cast("string"))
    schedule_table.replace(reset_jobs(jobs_df))
    return schedule_table


def daily_job_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Reset the stored schedule, then release the net-fare jobs followed by the regular jobs."""
    schedule_table = reset_schedule(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    for wave in WAVES:
        schedule_table.replace(release_wave(schedule_table.read(), wave, scope))
    return schedule_table.read()
