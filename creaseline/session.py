"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.creaseline.broadcastBytes"
GROUP_ROWS = "spark.creaseline.groupRows"
SORT_ROWS = "spark.creaseline.sortRows"

# Performance-only settings, which can also be applied to an externally created session.
TUNING_CONFIG = {
    # Deliveries compress about 100x, so a file that Spark considers too small to split
    # across cores can hold several hundred thousand rows of 120 columns.
    "spark.sql.files.openCostInBytes": "128k",
    # The same applies to shuffle partitions, whose rows may also fan out in a downstream join.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join keys even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs run the same stage many times. Let all iterations reuse one generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Ten years of monthly partitions are faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def create_session(
    master: str | None = None, extra_config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("creaseline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Plans over wide schemas are expensive to compile and to build from Python.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # AQE resends the full plan description to its listeners after every stage.
            "spark.sql.ui.explainMode": "simple",
            # Each sort and aggregate zeroes a memory page up front. This page size still allows 32 GB per task.
            "spark.buffer.pageSize": "4m",
            **TUNING_CONFIG,
            **(extra_config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum row count at which a group is processed by a single task."""
    return int(spark.conf.get(GROUP_ROWS, "500000"))


def get_sort_limit(spark: SparkSession) -> int:
    """Return the target row count per sort task when writing a clustered table."""
    return int(spark.conf.get(SORT_ROWS, "500000"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    All jobs finish before any error is raised, so nothing keeps writing after a failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
