"""Intermediate tables in a scratch directory shared by all executors."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airside.sources.workspace import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of config values overridden by active writes. The last write to finish restores the original.
_replaced = defaultdict(list)
_changing_setting = threading.Lock()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection."""
    with _changing_setting:
        _replaced[id(spark)].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _changing_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _replaced[id(spark)].pop())


class Scratch:
    """Context manager that creates a temporary directory for a job's intermediate tables and deletes it on exit.

    Stored tables survive executor loss. Unlike checkpoints, they support column pruning and give the optimizer
    accurate size statistics. Job results must be persisted elsewhere before the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._lifetime = scratch_folder(spark)

    def __enter__(self) -> "Scratch":
        self._folder = self._lifetime.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lifetime.__exit__(*exc_info)

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
        path = f"{self._folder}/{uuid4().hex}"
        writer = df.write.options(
            **{"compression": "zstd", "parquet.enable.dictionary": "false"}
        )
        with _eager_shuffle_cleanup(self._spark):
            writer.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)
