"""Utilities for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Each model fit caches its own copy of the training data, which limits concurrency.
MAX_CONCURRENT_JOBS = 4


class WeightedSemaphore:
    """Limits concurrent use of a shared resource, such as executor storage memory."""

    def __init__(self) -> None:
        self._used = 0
        self._changed = Condition()

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Acquire `amount` units, blocking until total usage would stay within `limit`.

        A request larger than `limit` waits for exclusive access instead.
        """
        with self._changed:
            self._changed.wait_for(
                lambda: not self._used or self._used + amount <= limit
            )
            self._used += amount
        try:
            yield
        finally:
            with self._changed:
                self._used -= amount
                self._changed.notify_all()


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `jobs` in a thread pool and return their results in submission order.

    Boosting runs many short sequential stages, so overlapping jobs improves cluster utilization.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
