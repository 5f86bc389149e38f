"""Upserts into a plain Parquet table of daily rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import DateType, StructField, StructType

from airside.sources.tables import ensure_partitioned_table, save_table


@dataclass(frozen=True)
class DailyTable:
    """A table that is unique on ``keys`` and partitioned by the month of ``fl_date``.

    An upsert rewrites only the affected partitions. Their new contents are fully staged before any
    is overwritten, so a batch interrupted at any point can be replayed safely.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> "DailyTable":
        """Open a table, creating its directories on first use."""
        ensure_partitioned_table(spark, path, "month")
        spark.range(0, numPartitions=1).write.parquet(
            f"{path}_staged_batch", mode="ignore"
        )
        return cls(spark, path, schema, keys)

    def read(self) -> DataFrame:
        return self._read_with_month(self.path).drop("month")

    def upsert(self, batch_id: int, compute_updates: Callable[[], DataFrame]) -> None:
        """Upsert the rows returned by ``compute_updates``, which may read this table."""
        staged_batch_df = self.spark.read.schema("id long").parquet(
            f"{self.path}_staged_batch"
        )
        if staged_batch_df.where(col("id") == batch_id).isEmpty():
            self._stage(compute_updates())
            save_table(
                self.spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"{self.path}_staged_batch",
            )
        self._publish()

    def _read_with_month(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, StructField("month", DateType())])
        ).parquet(path)

    def _stage(self, updates_df: DataFrame) -> None:
        updates_df = updates_df.withColumn("month", trunc("fl_date", "month"))
        affected_months = [
            row.month for row in updates_df.select("month").distinct().collect()
        ]
        existing_df = self._read_with_month(self.path).where(
            col("month").isin(affected_months)
        )
        merged_df = existing_df.join(
            updates_df, list(self.keys), "left_anti"
        ).unionByName(updates_df)
        save_table(merged_df.hint("rebalance", "month"), f"{self.path}_staged")

    def _publish(self) -> None:
        writer = self._read_with_month(f"{self.path}_staged").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="month")
