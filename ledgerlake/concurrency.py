"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CONCURRENCY_SETTING = "spark.ledgerlake.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8

_JOB_EXCEPTIONS = (PySparkException, Py4JJavaError, OSError, ValueError, LookupError)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs in a thread pool and return their results in input order.

    All jobs finish before any failure is raised.
    """
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENT_JOBS)))
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]


def try_run_job(
    name: str, job: Callable[..., Any], *args: Any
) -> tuple[Any, str | None]:
    """Run a job and return ``(result, None)``, or ``(None, one-line error)`` if it fails."""
    try:
        return job(*args), None
    except _JOB_EXCEPTIONS as error:
        message = (
            str(error.java_exception)
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        reason = f"{type(error).__name__}: {message.strip()}".splitlines()[0]
        log.error("%s failed: %s", name, reason)
        return None, reason
