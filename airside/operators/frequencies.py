"""Exact order statistics and moments from a table of value counts.

Pre-aggregating by value takes one scan, reduces whole-minute measures to a few thousand rows and
removes skew: even a value shared by a third of all rows becomes one row. The counts are then ranked
per range slice, so even a column of all-distinct values is never processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from airside.functions.aggregates import total, is_non_constant
from airside.functions.nulls import all_not_null
from airside.operators.joins import Lookup
from airside.operators.ordering import SLICE_COLUMN, SLICE_OFFSET_COLUMN, slice_by_range

QUARTILES = ("q1", "median", "q3")


def quantile(p: Column | float) -> Column:
    """Aggregate :meth:`Frequencies.ranked` rows to the exact quantile, interpolated at ``p * (n - 1)``."""
    position = (col("n") - 1) * p
    lower = F.max(when(col("before") <= floor(position), col("value")))
    upper = F.max(when(col("before") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def central_sum(power: int) -> Column:
    """Aggregate :meth:`Frequencies.ranked` rows to the weighted sum of ``(value - mean) ** power``."""
    deviation_sum = F.sum(col("weight") * F.pow(col("value") - col("mean"), power))
    return when(is_non_constant("value"), deviation_sum).otherwise(0.0)


@dataclass(frozen=True)
class Frequencies:
    """A frequency table with the group ``keys``, each ``value`` and its count as ``weight``."""

    rows: DataFrame
    keys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, keys: Sequence[str] = (), **counts: Column
    ) -> "Frequencies":
        """Count each value of ``column`` per group, ignoring rows with a null value or key.

        ``counts`` are additional aggregates per value. For pre-aggregated input, pass one named
        ``weight`` to override the default row count.
        """
        aggregates = [
            count.alias(name)
            for name, count in {"weight": F.count("*"), **counts}.items()
        ]
        counts_df = (
            rows.where(all_not_null(*keys, column))
            .groupBy(*keys, col(column).alias("value"))
            .agg(*aggregates)
        )
        return cls(slice_by_range(counts_df, *keys, "value"), tuple(keys))

    def where(self, condition: Column) -> "Frequencies":
        """Filter to the values that satisfy ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def variants(self, key: str, conditions: Mapping[str, Column]) -> "Frequencies":
        """Create a filtered copy of every group per condition, with the condition's name in the new group ``key``."""
        matched_names = array(
            *[when(condition, name) for name, condition in conditions.items()]
        )
        exploded_df = self.rows.withColumn(key, explode(matched_names)).where(
            isnotnull(key)
        )
        return Frequencies(exploded_df, (*self.keys, key))

    def ranked(self) -> DataFrame:
        """Add the group's size ``n``, its ``mean``, and ``before``, the count of smaller observations in the group."""
        weight = col("weight")
        slice_keys = [*self.keys, SLICE_COLUMN]
        running_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_stats_df = (
            self.rows.groupBy(*slice_keys)
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(weight * col("value")).alias("amount"),
            )
            .select(
                *slice_keys,
                (F.sum(weight).over(running_window) - weight).alias(
                    SLICE_OFFSET_COLUMN
                ),
                F.sum(weight).over(group_window).alias("n"),
                (
                    F.sum("amount").over(group_window)
                    / F.sum(weight).over(group_window)
                ).alias("mean"),
            )
        )
        rank_in_slice = (
            F.sum(weight).over(Window.partitionBy(*slice_keys).orderBy("value"))
            - weight
        )
        return (
            self.rows.join(slice_stats_df, slice_keys)
            .withColumn("before", col(SLICE_OFFSET_COLUMN) + rank_in_slice)
            .drop(SLICE_OFFSET_COLUMN)
        )

    def summary(self) -> DataFrame:
        """Return each group's ``n``, ``mean``, sample stddev ``sd``, min, max, quartiles and central moments."""
        n = total("weight")
        return (
            self.ranked()
            .groupBy(*self.keys)
            .agg(
                n.alias("n"),
                F.max("mean").alias("mean"),
                when(n > 1, sqrt(central_sum(2) / (n - 1))).alias("sd"),
                F.min("value").alias("min"),
                quantile(0.25).alias("q1"),
                quantile(0.5).alias("median"),
                quantile(0.75).alias("q3"),
                F.max("value").alias("max"),
                *[
                    try_divide(central_sum(power), n).alias(f"m{power}")
                    for power in (2, 3, 4)
                ],
            )
        )

    def lookup(self, *stat_cols: str) -> Lookup:
        """Return the selected :meth:`summary` columns as a lookup table to join on the group keys."""
        return Lookup.of(self.summary().select(*self.keys, *stat_cols), self.keys)

    def with_summary(self, *stat_cols: str) -> "Frequencies":
        """Add the selected columns of each group's :meth:`summary` to its rows."""
        if self.keys:
            return replace(
                self, rows=self.lookup(*stat_cols).attach(self.rows, spread_by="value")
            )
        global_stats = self.summary().select(*stat_cols).first().asDict()
        return replace(
            self,
            rows=self.rows.withColumns(
                {name: lit(x).cast("double") for name, x in global_stats.items()}
            ),
        )
