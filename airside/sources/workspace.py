"""Shared storage, accessible to all executors, for checkpoints and default job outputs."""

import gc
import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.sources.tables import save_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="airside-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output: str | None = None
) -> str:
    """Return ``output`` if given, otherwise a unique path for this run under the checkpoint directory."""
    return output or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"


def _remove_scratch(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the checkpoint directory and delete it on exit."""
    scratch_dir = resolve_output_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        _remove_scratch(spark, scratch_dir)


@contextmanager
def scratch_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves a DataFrame to a scratch directory.

    Each version may depend on the previous one, which is deleted after the write.
    """
    with ExitStack() as cleanup_stack:

        def save_version(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return save_table(
                    rows, cleanup_stack.enter_context(scratch_folder(spark))
                )

        yield save_version


class ScratchParts:
    """Context manager for a partitioned scratch table that is deleted on exit.

    Rows are partitioned by ``part``, in ``range(n_parts)``, so a step can free disk space as it consumes them.
    """

    def __init__(
        self, spark: SparkSession, partition_expr: Column, n_parts: int
    ) -> None:
        self._spark = spark
        self._part = partition_expr
        self._n_parts = n_parts
        self._folder = resolve_output_dir(spark, "scratch")
        self._version = 0
        self._stored = None

    def __enter__(self) -> "ScratchParts":
        return self

    def __exit__(self, *exc_info: object) -> None:
        _remove_scratch(self._spark, self._folder)

    @property
    def rows(self) -> DataFrame:
        return self._stored.drop("part")

    def store(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Overwrite the table with one or more DataFrames, which may depend on its current contents."""
        path = f"{self._folder}/{self._version + 1}"
        for df in dfs:
            partitioned_df = df.withColumn("part", self._part)
            partitioned_df.write.parquet(path, mode="append", partitionBy="part")
        _remove_scratch(self._spark, f"{self._folder}/{self._version}")
        self._version, self._stored = self._version + 1, self._spark.read.schema(
            partitioned_df.schema
        ).parquet(path)
        return self.rows

    def drain(self) -> Iterator[DataFrame]:
        """Yield each partition in order, deleting it as soon as the next one is requested."""
        for partition_id in range(self._n_parts):
            yield self._stored.where(col("part") == partition_id).drop("part")
            _remove_scratch(
                self._spark, f"{self._folder}/{self._version}/part={partition_id}"
            )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files, which Spark only detects during garbage collection."""
    gc.collect()
    spark._jvm.System.gc()
