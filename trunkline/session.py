"""SparkSession setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle in a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs rerun their plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression multiplies the Py4J calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "trunkline",
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a SparkSession. Both `settings` and the cluster configuration override `SQL_DEFAULTS`.

    The Spark UI is disabled unless enabled in `settings`.
    """
    overrides = {
        "spark.app.name": app_name,
        "spark.ui.enabled": "false",
        **(settings or {}),
    }
    sc = SparkContext.getOrCreate(SparkConf().setAll(list(overrides.items())))
    sc.setLogLevel(log_level)
    missing_defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not sc.getConf().contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that small tables do not underutilize the cluster.

    Results are returned in the order of `items`. The first exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
