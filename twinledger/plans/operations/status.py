"""Check whether the new system has finished processing a day's input files and jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from twinledger.functions.sides import NEW, is_side
from twinledger.functions.time import (
    hours_interval,
    timestamp_ntz_literal,
    start_of_day,
)
from twinledger.plans.billing.periods import build_market_days
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sources.tables import read_table

# Input files without a market are counted under this code.
GLOBAL_MARKET_CODE = "ACLI"

NET_FARE_TYPE = "PROCESS_NET_FARE"
UNMONITORED_JOB = "GL-ASBSCONT"

# Terminal statuses, successful or not, keyed by the name of their count column.
FILE_OUTCOMES = {
    "completed": "COMPLETE",
    "rejected": "REJECTED",
    "failed": "FAILED",
    "unloaded": "UNLOADED",
}
JOB_OUTCOMES = {"completed": "COMPLETED", "failed": "FAILED"}

FILES = "files"
NETFARE = "netfare"
JOBS = "jobs"

# Timeout in hours for each daily stage, in execution order.
STAGE_TIMEOUT_HOURS = {FILES: 2, NETFARE: 1, JOBS: 4}

READY = "READY"
PENDING = "PENDING"
TIMED_OUT = "TIMED_OUT"

# A regression run replays past days with a simulated clock, so the current time is a parameter.
DEFAULT_AS_OF = datetime(2024, 3, 15, 1, 30)


def is_net_fare() -> Column:
    """Return a predicate matching net-fare jobs."""
    return col("job_type") == NET_FARE_TYPE


def is_regular() -> Column:
    """Return a predicate matching jobs that are neither net-fare nor ad hoc. Null types or frequencies do not match."""
    return ~is_net_fare() & (col("frequency_type") != "AD_HOC")


def get_monitored_loads(loads_df: DataFrame) -> DataFrame:
    """Return the new system's started loads, with the market and ``run_date`` they are counted under."""
    started_df = loads_df.filter(is_side(NEW) & col("start_datetime").isNotNull())
    return started_df.withColumns(
        {
            "bsp_code": coalesce("bsp_code", lit(GLOBAL_MARKET_CODE)),
            "run_date": col("start_datetime").cast("date"),
        }
    )


def get_monitored_jobs(jobs_df: DataFrame) -> DataFrame:
    """Return the jobs that must finish before a day is ready, with their ``run_date`` and ``stage``."""
    is_monitored = is_net_fare() | (is_regular() & (col("job_name") != UNMONITORED_JOB))
    return jobs_df.filter(
        is_monitored & isnotnull("bsp_code") & isnotnull("expected_starttime")
    ).withColumns(
        {
            "run_date": col("expected_starttime").cast("date"),
            "stage": when(is_net_fare(), NETFARE).otherwise(JOBS),
        }
    )


def count_outcomes(
    df: DataFrame, status_col: str, outcomes: Mapping[str, str]
) -> DataFrame:
    """Count rows per market and day: the ``total``, each outcome, and the ``unaccounted`` remainder."""
    return df.groupBy(*MARKET_DAY).agg(
        count("*").alias("total"),
        *(
            count_if(col(status_col) == status).alias(name)
            for name, status in outcomes.items()
        ),
        (count("*") - count_if(col(status_col).isin(*outcomes.values()))).alias(
            "unaccounted"
        ),
    )


def count_stage_outcomes(
    stage: str, loads_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Apply `count_outcomes` to the loads or jobs of one stage."""
    if stage == FILES:
        return count_outcomes(
            get_monitored_loads(loads_df), "file_status", FILE_OUTCOMES
        )
    return count_outcomes(
        get_monitored_jobs(jobs_df).filter(col("stage") == stage),
        "job_status",
        JOB_OUTCOMES,
    )


def evaluate_stage(
    stage: str,
    days_df: DataFrame,
    loads_df: DataFrame,
    jobs_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the ``state`` of one stage for each ``run_date`` in ``days_df``, aggregated across markets."""
    pending_counts_df = (
        count_stage_outcomes(stage, loads_df, jobs_df)
        .groupBy("run_date")
        .agg(
            F.sum("unaccounted").alias("unaccounted"),
            count_if(col("unaccounted") > 0).alias("waiting_markets"),
        )
    )
    is_overdue = timestamp_ntz_literal(as_of) >= start_of_day(
        "run_date"
    ) + hours_interval(STAGE_TIMEOUT_HOURS[stage])
    state = (
        when(col("unaccounted") == 0, READY)
        .when(is_overdue, TIMED_OUT)
        .otherwise(PENDING)
    )
    return (
        days_df.join(pending_counts_df, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            lit(stage).alias("stage"),
            "unaccounted",
            "waiting_markets",
            state.alias("state"),
        )
    )


def _read_status(
    stage: str, spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    loads_df, jobs_df = (
        read_table(spark, data_dir, name, scope.has_day("day"))
        for name in ("opr_inputfile_log", "opr_job")
    )
    return count_stage_outcomes(stage, loads_df, jobs_df).filter(scope.covers())


def inputfile_status(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count input files per market and day by load outcome, including unfinished loads."""
    return _read_status(FILES, spark, data_dir, scope)


def netfare_status(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count net-fare jobs per market and day by outcome, including unfinished jobs."""
    return _read_status(NETFARE, spark, data_dir, scope)


def job_status(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count regular jobs per market and day by outcome, including unfinished jobs."""
    return _read_status(JOBS, spark, data_dir, scope)


def readiness_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each stage is ready, pending or timed out on each day."""
    days_df = (
        build_market_days(read_table(spark, data_dir, "ref_setup"))
        .select("run_date")
        .distinct()
    )
    loads_df = read_table(spark, data_dir, "opr_inputfile_log")
    jobs_df = read_table(spark, data_dir, "opr_job")
    return reduce(
        DataFrame.unionByName,
        (
            evaluate_stage(stage, days_df, loads_df, jobs_df, as_of)
            for stage in STAGE_TIMEOUT_HOURS
        ),
    )
