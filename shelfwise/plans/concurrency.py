"""Run independent chains of Spark jobs concurrently, so stragglers do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run tasks in threads and return their results in order.

    Each task inherits the caller's job group and settings.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def for_each_key(
    spark: SparkSession, keys: Iterable[Key], task: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run `task(key)` concurrently for all keys and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(task, key) for key in keys)))
    )


def run_once(task: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `task` across threads: the first caller runs it and the others wait for the result.

    Tables it writes belong to the `temporary_steps` block enclosing this call, not to the block
    that invokes the returned function.
    """
    cached_task = cache(partial(copy_context().run, task))
    lock = Lock()

    def wrapper() -> Result:
        with lock:
            return cached_task()

    return wrapper
