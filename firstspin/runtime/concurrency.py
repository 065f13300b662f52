"""Run independent Spark actions concurrently, so that straggler tasks do not idle the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in argument order.

    A failure is raised only after all actions have finished. The actions inherit the caller's job
    group and staging scope.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to the items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
