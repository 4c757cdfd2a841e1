"""Run independent Spark actions concurrently so that small jobs don't leave the cluster underutilized."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> dict[Item, Future[Result]]:
    """Apply ``action`` to each item in a thread pool under the caller's job group, and wait for completion.

    A failure doesn't cancel the other actions; it is raised when ``result()`` is called on its future.
    """
    with ThreadPoolExecutor(workers) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently and return their results, or raise the first failure after all have finished."""
    return [
        future.result()
        for future in map_concurrently(spark, lambda action: action(), actions).values()
    ]
