"""Run independent Spark jobs concurrently to make use of otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_as_completed(
    spark: SparkSession, steps: Mapping[str, Callable]
) -> Iterator[tuple[str, Future]]:
    """Submit all steps with the caller's job group and context, and yield ``(name, future)`` as each completes."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        future_to_name = {
            pool.submit(copy_context().run, wrap_target(step)): name
            for name, step in steps.items()
        }
        for future in as_completed(future_to_name):
            yield future_to_name[future], future


def run_concurrently(spark: SparkSession, **steps: Callable) -> dict:
    """Run all steps to completion, then return their results by name or raise the first exception."""
    return {
        name: future.result() for name, future in list(run_as_completed(spark, steps))
    }
