"""Test that jobs return the same rows after losing shuffle output, as happens on executor failure."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.made_up import collect_multiset
from twinledger.llm import queries
from twinledger.llm.__main__ import JOBS

NUM_FAILURES = 3  # Spark aborts a stage after four failed attempts
SHUFFLE_JOBS = [job for job in JOBS if job is not queries.license_labels]


def lose_outputs(spark, done):
    """Drop all shuffle output whenever a new shuffle produces any, and return the recomputed shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    lost_ids = set()
    recomputed_ids = set()
    failure_count = 0
    while True:
        is_done = done.wait(0.005)
        polled_ids = range(
            first_shuffle_id, max(lost_ids, default=first_shuffle_id) + 20
        )
        available_ids = {
            shuffle_id
            for shuffle_id in polled_ids
            if tracker.getNumAvailableOutputs(shuffle_id)
        }
        recomputed_ids |= available_ids & lost_ids
        if is_done or failure_count == NUM_FAILURES and recomputed_ids:
            return recomputed_ids
        if failure_count < NUM_FAILURES and available_ids - lost_ids:
            tracker.removeOutputsOnExecutor(executor_id)
            lost_ids = lost_ids | available_ids
            failure_count = failure_count + 1


@pytest.fixture(scope="module")
def undisturbed(spark, pool, tiny):
    return dict(
        zip(
            SHUFFLE_JOBS,
            pool.map(
                lambda job: collect_multiset(job(spark.newSession(), tiny)),
                SHUFFLE_JOBS,
            ),
        )
    )


@pytest.mark.parametrize("job", SHUFFLE_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny, undisturbed, job):
    expected = undisturbed[job]
    done = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        recomputed_future = pool.submit(lose_outputs, spark, done)
        try:
            assert collect_multiset(job(spark, tiny)) == expected
        finally:
            done.set()
    assert recomputed_future.result()
