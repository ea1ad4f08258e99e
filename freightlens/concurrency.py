"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    Small writes and model fitting steps leave most cores idle when run sequentially.
    Each call inherits the caller's job group and tags, so cancelling those also cancels its jobs.
    On failure, pending calls are cancelled and the exception is raised once running calls finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
