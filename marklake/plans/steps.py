"""Helpers for running independent job steps concurrently and logging outcome counts."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the steps' Spark jobs concurrently so straggler tasks do not leave executors idle.

    Returns the results in step order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def report_outcomes(job_name: str, df: DataFrame) -> dict[str, int]:
    """Log and return row counts grouped by the low-cardinality ``outcome`` column."""
    counts = dict(sorted(df.groupBy("outcome").count().collect()))
    log.info("%s: %s", job_name, counts)
    return counts
