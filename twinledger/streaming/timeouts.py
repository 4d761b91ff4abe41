"""Record one final verdict for each stage of a day: ready or timed out.

A stage covers the input files, the net-fare jobs or the other jobs of one market and day. While it is pending, its
state is the verdict it will get if no more changes arrive, and a timer is set for the time of that verdict. New changes
update both. Timers fire on clock time alone, so an idle feed cannot keep a stage pending.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from twinledger.functions.money import null_to_zero
from twinledger.functions.sql import build_in_predicate
from twinledger.functions.time import hours_interval
from twinledger.operators.increments import WEIGHT
from twinledger.operators.lookup import join_summary
from twinledger.plans.operations.status import (
    STAGE_TIMEOUT_HOURS,
    FILE_OUTCOMES,
    FILES,
    JOB_OUTCOMES,
    READY,
    TIMED_OUT,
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
from twinledger.streaming.timers import Timers, make_offset_clock
from twinledger.streaming.watch import GroupMonitor

WAIT_KEY = (*MARKET_DAY, "stage")
# Identifies an item that a stage waits for: a load or a job, by its sequence number.
ITEM_KEY = ("is_job", "number")


def get_awaited_items(loads: DataFrame, jobs: DataFrame) -> DataFrame:
    """Union the load and job log changes into items with their stage key, start time (``starts``) and weight."""
    loads = get_monitored_loads(loads).withColumn("stage", lit(FILES))
    loads = loads.selectExpr(
        *WAIT_KEY, "false", "inputfile_log_seq", "start_datetime", WEIGHT
    )
    jobs = get_monitored_jobs(jobs).selectExpr(
        *WAIT_KEY, "true", "job_seq", "expected_starttime", WEIGHT
    )
    return loads.union(jobs).toDF(*WAIT_KEY, *ITEM_KEY, "starts", WEIGHT)


def get_item_changes(feed: DataFrame) -> DataFrame:
    """Unpivot changes with a non-null status into one row per referenced load or job, with a ``finished`` flag."""
    load_finished, job_finished = (
        build_in_predicate("status", outcomes.values())
        for outcomes in (FILE_OUTCOMES, JOB_OUTCOMES)
    )
    unpivot_expr = f"stack(2, false, inputfile_log_seq, {load_finished}, true, job_seq, {job_finished}) as (is_job, number, finished)"
    changes = feed.filter("status is not null").selectExpr(
        unpivot_expr, "change_seq", "changed_at", "received_at"
    )
    return changes.filter("number is not null")


def compute_expected_verdicts(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each stage's verdict, assuming no further changes arrive before it is decided.

    A stage's timeout window opens when its last item starts. The stage is ready at the earliest time from then on, and
    before its deadline, at which the latest change received for every item marks that item as finished.
    """
    timeout = coalesce(
        *(
            when(col("stage") == stage, hours_interval(hours))
            for stage, hours in STAGE_TIMEOUT_HOURS.items()
        )
    )
    stages = items.groupBy(*WAIT_KEY).agg(
        count("*").alias("total"), F.max("starts").alias("begins")
    )
    stages = stages.withColumn("deadline", col("begins") + timeout)
    on_time_changes = changes.join(
        join_summary(items, stages, WAIT_KEY), list(ITEM_KEY)
    ).filter("received_at <= deadline")

    # Changes received before the timeout window opens are clamped to its start. Each time an item's finished flag
    # flips, it adds +1 or -1 to the running count of finished items.
    grouped_changes = on_time_changes.groupBy(
        *WAIT_KEY, *ITEM_KEY, greatest("received_at", "begins").alias("moment")
    )
    latest_per_timestamp = grouped_changes.agg(
        F.max(struct("changed_at", "change_seq", "finished")).alias("news")
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("moment")
    item_states = latest_per_timestamp.withColumn(
        "finished", F.max("news").over(item_window)["finished"].cast("int")
    )
    deltas = item_states.withColumn(
        "step", col("finished") - lag("finished", default=0).over(item_window)
    )
    counts = deltas.groupBy(*WAIT_KEY, "moment").agg(F.sum("step").alias("step"))
    counts = counts.withColumn(
        "finished", F.sum("step").over(Window.partitionBy(*WAIT_KEY).orderBy("moment"))
    )

    outcomes = (
        stages.join(counts, list(WAIT_KEY), "left")
        .groupBy(*WAIT_KEY, "total", "deadline")
        .agg(
            expr(
                "min(if(finished = total and moment < deadline, moment, null)) as ready_at"
            ),
            null_to_zero(F.sum("step")).alias("finished"),
        )
    )
    return outcomes.selectExpr(
        *WAIT_KEY,
        "total",
        "deadline",
        f"if(ready_at is null, '{TIMED_OUT}', '{READY}') as state",
        "coalesce(ready_at, deadline) as decided_at",
        "if(ready_at is null, total - finished, 0) as unfinished",
    )


def stream_stage_timeouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Record whether each market, day and stage finished on time, as soon as that is decided.

    ``as_of`` is the current time of the system under test, and advances while the stream runs. If it is omitted, a
    long-running stream uses the local clock, and a single pass treats the feed as complete. The feed must contain
    every change received up to the clock time. Stored verdicts are immutable.
    """
    tables_dir = f"{resolve_output_folder(spark, out_dir)}/tables"
    verdicts_table = open_live_table(spark, f"{tables_dir}/stage_verdicts", WAIT_KEY)
    pending_table = open_live_table(spark, f"{tables_dir}/live_open_waits", WAIT_KEY)
    timers = Timers(pending_table, verdicts_table, at="decided_at")
    monitor = GroupMonitor(
        subject=ITEM_KEY,
        locator=["run_date"],
        events=open_live_table(
            spark, f"{tables_dir}/live_item_changes", [*ITEM_KEY, "change_seq"]
        ),
        results=pending_table,
        judge=lambda items, changes: compute_expected_verdicts(
            timers.not_fired(items, "run_date"), changes
        ),
        condense=DataFrame.distinct,
    )
    event_stream = get_item_changes(pace.read(spark, data_dir, "opr_status_change"))
    item_stream = get_awaited_items(
        stream_log_changes(spark, data_dir, LOADS),
        stream_log_changes(spark, data_dir, "opr_job"),
    )
    clock = (
        make_offset_clock(as_of or datetime.now())
        if pace.every
        else lambda: as_of or datetime.max
    )
    for _ in pace.turns():
        # Read the clock first, so that no timer fires ahead of a change that is still in the backlog.
        now = clock()
        monitor.catch_up(event_stream, item_stream)
        timers.fire(now)
    return verdicts_table.read()
