"""Concurrent submission of independent Spark jobs to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Map `func` over `items` in a thread pool, preserving order. Threads inherit the caller's job group and tags."""
    pool = ThreadPoolExecutor(max(1, max_workers))
    try:
        # Wrapping once per item gives every thread its own copy of Spark's thread-local properties.
        futures = [
            pool.submit(_inherit_thread_context(spark, func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _inherit_thread_context(spark: SparkSession, func: Callable) -> Callable:
    decorator = inheritable_thread_target(spark)
    # When pinned thread mode is disabled, PySpark returns the argument unchanged and there is no context to inherit.
    return func if decorator is spark else decorator(func)
