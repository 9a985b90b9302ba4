"""Helpers that run independent Spark actions concurrently to improve cluster utilisation."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Apply `action` to all items concurrently. The first failure is raised once all finish."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, actions, lambda action: action())
