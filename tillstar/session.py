"""Spark sessions and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_DEFAULT_CONF = {
    # Joins on skewed keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One report run compiles several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. Cluster size and ``spark.checkpoint.dir`` are left open."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so stragglers do not idle the cluster.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(_inherit_thread_properties(spark, job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _inherit_thread_properties(
    spark: SparkSession, job: Callable[[Item], Result]
) -> Callable[[Item], Result]:
    """Wrap ``job`` with its own copy of the calling thread's job group, scheduler pool and tags."""
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
