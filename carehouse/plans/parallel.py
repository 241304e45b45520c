"""Submit independent Spark jobs concurrently, so small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `work` on all items concurrently. Errors are raised only after all calls finish."""
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def run_in_background(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Callable[[], Result]]:
    """Run `work` in a background thread and yield a function that waits for its result.

    If `work` fails, its exception takes precedence over any raised in the `with` block.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        try:
            yield future.result
        finally:
            future.result()
