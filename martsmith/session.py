"""Spark session setup for the CLI and helpers for submitting independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# The settings below only tune execution and do not affect results. This first group must be set at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2000 partitions Spark otherwise records only average block sizes, which prevents skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Incremental jobs run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column slows down plan construction for wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster configuration and ``spark-submit --conf`` override these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Unlike the default, this timestamp type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(
    name: str = "martsmith",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(name).config(map=builder_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in builder_settings and not spark.sparkContext.getConf().contains(
            key
        ):
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently, so one table's straggler tasks don't leave the cluster idle.

    Results preserve the order of ``items``. If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
