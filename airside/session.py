"""Helpers for configuring the Spark session and running independent Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session that cleans up unreferenced checkpoints.

    These settings do not affect results, so every job also accepts an externally created session.
    """
    builder = SparkSession.builder.appName("airside").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs run many short queries, so per-query planning and codegen overhead is significant.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by key before an expensive step if there are fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps in a thread pool so that their Spark jobs execute concurrently."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
