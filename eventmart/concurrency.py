"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run the steps in parallel threads so that one can use the cores another leaves idle.

    Steps inherit the caller's job group and scratch scope, and may write different tables in the
    same transaction. All steps finish before the first failed step's exception is raised, so none
    outlives the call.
    """
    with ThreadPoolExecutor() as executor:
        futures = [
            executor.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
