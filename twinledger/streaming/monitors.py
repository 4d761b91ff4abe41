"""Monitor input files and jobs through the status change feed instead of polling their tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from twinledger.functions.time import hours_interval, timestamp_ntz_literal
from twinledger.operators.increments import WEIGHT
from twinledger.plans.operations.job_feed import latest_changes
from twinledger.plans.operations.status import (
    STAGE_TIMEOUT_HOURS,
    FILE_OUTCOMES,
    JOB_OUTCOMES,
    JOBS,
    NETFARE,
    count_outcomes,
    is_net_fare,
    get_monitored_jobs,
    get_monitored_loads,
)
from twinledger.scope import MARKET_DAY
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.journal import LOADS
from twinledger.streaming.follow import (
    AVAILABLE_NOW,
    Pace,
    stream_log_changes,
    open_live_table,
)
from twinledger.streaming.watch import GroupMonitor

STAGE_KEY = (*MARKET_DAY, "stage")
LOAD_NUMBER = "inputfile_log_seq"


def _read_status_feed(
    spark: SparkSession, data_dir: str, pace: Pace, subject: str
) -> DataFrame:
    return pace.read(spark, data_dir, "opr_status_change").select(
        subject, "changed_at", "change_seq", "status"
    )


def count_loads(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `count_outcomes` to the latest status of each load, excluding loads with no status changes."""
    return count_outcomes(
        loads.join(latest_changes(changes, LOAD_NUMBER), LOAD_NUMBER),
        "status",
        FILE_OUTCOMES,
    )


def stream_inputfile_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain input file counts per market and day as file statuses change.

    A status change is counted as soon as its load is logged, regardless of which arrives first.
    """
    tables_dir = f"{resolve_output_folder(spark, out_dir)}/tables"
    monitor = GroupMonitor(
        subject=[LOAD_NUMBER],
        locator=["run_date"],
        events=open_live_table(
            spark, f"{tables_dir}/live_load_statuses", [LOAD_NUMBER, "change_seq"]
        ),
        results=open_live_table(
            spark, f"{tables_dir}/live_inputfile_status", MARKET_DAY
        ),
        judge=count_loads,
        condense=partial(latest_changes, subject=LOAD_NUMBER),
    )
    loads = get_monitored_loads(stream_log_changes(spark, data_dir, LOADS)).select(
        *MARKET_DAY, LOAD_NUMBER, WEIGHT
    )
    return monitor.follow(
        _read_status_feed(spark, data_dir, pace, LOAD_NUMBER), loads, pace
    )


def judge_gates(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return whether and when all jobs from `get_monitored_jobs` finished, per market, day and stage."""
    is_finished = coalesce("status", "job_status").isin(*JOB_OUTCOMES.values())
    unfinished_count = count("*") - count_if(is_finished)
    return (
        jobs.join(latest_changes(changes, "job_seq"), "job_seq", "left")
        .groupBy(*STAGE_KEY)
        .agg(
            count("*").alias("total"),
            unfinished_count.alias("unfinished"),
            (unfinished_count == 0).alias("ready"),
            when(unfinished_count == 0, F.max("changed_at")).alias("ready_at"),
        )
    )


def stream_job_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a readiness flag per market, day and stage that is set once all of its jobs have finished."""
    tables_dir = f"{resolve_output_folder(spark, out_dir)}/tables"
    monitor = GroupMonitor(
        subject=["job_seq"],
        locator=["run_date"],
        events=open_live_table(
            spark, f"{tables_dir}/live_job_statuses", ["job_seq", "change_seq"]
        ),
        results=open_live_table(spark, f"{tables_dir}/live_job_gates", STAGE_KEY),
        judge=judge_gates,
        condense=partial(latest_changes, subject="job_seq"),
    )
    jobs = get_monitored_jobs(stream_log_changes(spark, data_dir, "opr_job")).select(
        *STAGE_KEY, "job_seq", "job_status", WEIGHT
    )
    return monitor.follow(
        _read_status_feed(spark, data_dir, pace, "job_seq"), jobs, pace
    )


def with_deadlines(jobs: DataFrame) -> DataFrame:
    """Add the ``deadline`` and ``due_date`` columns, dropping jobs that have no deadline."""
    timeout = when(
        is_net_fare(), hours_interval(STAGE_TIMEOUT_HOURS[NETFARE])
    ).otherwise(hours_interval(STAGE_TIMEOUT_HOURS[JOBS]))
    deadline = col("expected_starttime") + timeout
    return jobs.filter(deadline.isNotNull()).withColumns(
        {"deadline": deadline, "due_date": deadline.cast("date")}
    )


def sightings_of(changes: DataFrame) -> DataFrame:
    """Return each job's earliest end time (``ended_at``) and latest change time (``seen_at``).

    The row with a null ``job_seq`` aggregates the whole feed.
    """
    ended_at = when(col("status").isin(*JOB_OUTCOMES.values()), col("changed_at"))
    timestamped = changes.filter(isnotnull("changed_at")).withColumn(
        "job_seq", explode(array("job_seq", lit(None)))
    )
    return timestamped.groupBy("job_seq").agg(
        F.min(ended_at).alias("ended_at"), F.max("changed_at").alias("seen_at")
    )


def find_overdue_jobs(
    jobs: DataFrame, job_activity: DataFrame, event_time: datetime | None
) -> DataFrame:
    """Return the jobs seen in the feed that missed a deadline earlier than ``event_time``."""
    end_times = job_activity.groupBy("job_seq").agg(F.min("ended_at").alias("ended_at"))
    past_deadline = jobs.filter(
        col("deadline") < timestamp_ntz_literal(event_time) if event_time else "false"
    )
    return past_deadline.join(end_times, "job_seq").filter(
        "ended_at is null or ended_at > deadline"
    )


def stream_overdue_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each job that missed its deadline, retracting it if late data shows the job was on time.

    Any change in the feed advances event time, so jobs that stop reporting are detected too.
    """
    tables_dir = f"{resolve_output_folder(spark, out_dir)}/tables"
    activity_table = open_live_table(
        spark, f"{tables_dir}/live_job_sightings", ["job_seq", "ended_at", "seen_at"]
    )
    alerts_table = open_live_table(
        spark, f"{tables_dir}/live_overdue_jobs", ["due_date"]
    )
    last_check_table = open_live_table(spark, f"{alerts_table.path}/clock", [])

    def get_max_event_time() -> datetime | None:
        return (
            activity_table.read(where="job_seq is null")
            .agg(F.max("seen_at"))
            .first()[0]
        )

    def check_elapsed_deadlines() -> None:
        """Re-evaluate jobs whose deadline has passed since the previous batch, even if they had no new events."""
        if not (now := get_max_event_time()):
            return
        if last_check_table.exists():
            time_range = timestamp_ntz_literal(
                last_check_table.read().first()[0]
            ), timestamp_ntz_literal(now)
            candidate_jobs = monitor.members.read(
                where=col("due_date").between(
                    *(bound.cast("date") for bound in time_range)
                )
            )
            monitor.judge_again(
                candidate_jobs.filter(col("deadline").between(*time_range))
            )
        last_check_table.replace(
            spark.range(1, numPartitions=1).select(
                timestamp_ntz_literal(now).alias("clock")
            )
        )

    monitor = GroupMonitor(
        subject=["job_seq"],
        locator=["due_date"],
        events=activity_table,
        results=alerts_table,
        judge=lambda jobs, job_activity: find_overdue_jobs(
            jobs, job_activity, get_max_event_time()
        ),
        condense=sightings_of,
        after_batch=check_elapsed_deadlines,
    )
    jobs = with_deadlines(stream_log_changes(spark, data_dir, "opr_job"))
    jobs = jobs.select(
        "job_seq", "bsp_code", "job_type", "deadline", "due_date", WEIGHT
    )
    return monitor.follow(
        _read_status_feed(spark, data_dir, pace, "job_seq"), jobs, pace
    ).drop("due_date")
