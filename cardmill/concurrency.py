"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cardmill.settings import CONCURRENT_JOBS

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the actions concurrently under the caller's job group, and return their results in order.

    `max_workers` can only lower the configured concurrency limit. Actions beyond the limit are queued.
    """
    configured_limit = CONCURRENT_JOBS.of(spark)
    with ThreadPoolExecutor(
        min(configured_limit, max_workers or configured_limit)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
