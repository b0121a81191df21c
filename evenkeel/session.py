"""Spark session setup for standalone runs, and concurrent execution of actions on one session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's default batch sizes assume rows of a few bytes, but a vector or sketch takes kilobytes.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by the launcher."""
    builder = SparkSession.builder.appName("evenkeel").config(
        map=_SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that small jobs do not leave cores idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
