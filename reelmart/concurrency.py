"""Submit independent Spark jobs concurrently so that small tables are not blocked by large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item under the caller's job group, and return the results in order.

    If one job fails the others still finish, so nothing is left running when the error is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each job separately: the wrapper holds local properties that Spark mutates per query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(*jobs: Callable[[], Any]) -> list:
    """Run the given callables concurrently and return their results in order."""
    return map_concurrently(lambda job: job(), jobs)
