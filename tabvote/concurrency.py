"""Submit independent Spark jobs concurrently to make use of idle executors."""

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_PARALLELISM = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags. The first failure is raised, and items
    that have not yet started are skipped.
    """
    stop_event = threading.Event()

    def run_task(item: Item) -> Result | None:
        try:
            return None if stop_event.is_set() else func(item)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(parallelism) as pool:
        try:
            # Wrap once per item so that threads do not share Spark local properties.
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_task), i)
                for i in items
            ]
            return [future.result() for future in futures]
        finally:
            stop_event.set()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)


class ResultCache:
    """Thread-safe memoization cache. Concurrent callers for a key wait on the first computation."""

    def __init__(self):
        self._locks, self._results = {}, {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
