"""Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run actions concurrently and return their results in order. Wait for all to finish before raising an error."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
