"""The two-sample Kolmogorov-Smirnov test, a nonparametric comparison of distributions."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from airside.functions.aggregates import total
from airside.functions.distributions import SIGNIFICANCE_LEVEL, reported_p_value
from airside.operators.frequencies import Frequencies
from airside.operators.ordering import SLICE_COLUMN
from airside.operators.reshape import explode_variants


def kolmogorov_upper_tail(x: Column) -> Column:
    """Return ``P(K > x)`` for the limiting Kolmogorov distribution.

    Uses separate series for ``x >= 1`` and ``x < 1``, each accurate over its own range.
    """
    large_x_series = 2 * sum(
        (-1) ** (j - 1) * exp(-2 * j**2 * x**2) for j in range(1, 6)
    )
    small_x_series = 1 - math.sqrt(2 * math.pi) / x * sum(
        exp(-((k * math.pi / x) ** 2) / 8) for k in (1, 3, 5)
    )
    return when(x >= 1, large_x_series).when(x > 0, small_x_series).otherwise(1.0)


def _cumulative_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert counts per ``value`` to running totals, computed within each slice and offset by preceding slices."""
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = counts_df.groupBy(SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets_df = slice_totals_df.select(
        SLICE_COLUMN,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_start")
            for name in columns
        ],
    )
    running_window = Window.partitionBy(SLICE_COLUMN).orderBy("value")
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return counts_df.join(broadcast(offsets_df), SLICE_COLUMN).select(
        "value",
        *[
            (col(f"{name}_start") + F.sum(name).over(running_window)).alias(name)
            for name in columns
        ],
    )


def pairwise_ks_tests(
    df: DataFrame, value_col: str, group_col: str, levels: Sequence
) -> DataFrame:
    """Run a KS test for each pair of non-empty ``levels`` of ``group_col``, returning one row per pair.

    ``ks_stat`` is the maximum distance between the empirical CDFs, and ``at_value`` is the smallest value at
    which it occurs. Distances are compared as scaled integers, so rounding cannot affect ``at_value``.
    """
    level_counts = {
        f"count_{i}": count_if(col(group_col) == level)
        for i, level in enumerate(levels)
    }
    counts_df = Frequencies.of(df, value_col, **level_counts).rows
    sample_sizes = counts_df.agg(*map(total, level_counts)).first()

    def get_level_columns(i: int, suffix: str) -> dict[str, Column]:
        columns = {
            "level": lit(levels[i]),
            "n": lit(sample_sizes[i]).cast("long"),
            "reached": col(f"count_{i}"),
        }
        return {f"{name}_{suffix}": column for name, column in columns.items()}

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18, 0)")

    pairs = explode_variants(
        get_level_columns(a, "a") | get_level_columns(b, "b")
        for a, b in combinations(range(len(levels)), 2)
    )
    scaled_distance = F.abs(
        to_decimal("reached_a") * to_decimal("n_b")
        - to_decimal("reached_b") * to_decimal("n_a")
    )
    max_distance_df = (
        _cumulative_counts(counts_df, list(level_counts))
        .select("value", pairs)
        .where("n_a > 0 AND n_b > 0 AND reached_a + reached_b > 0")
        .groupBy("level_a", "level_b", "n_a", "n_b")
        .agg(
            F.max(scaled_distance).cast("double").alias("gap"),
            min_by("value", struct(-scaled_distance, "value")).alias("at_value"),
        )
    )
    size_product = col("n_a").cast("double") * col("n_b")
    ks_stat = col("gap") / size_product
    p_value = reported_p_value(
        kolmogorov_upper_tail(ks_stat * sqrt(size_product / (col("n_a") + col("n_b"))))
    )
    results_df = max_distance_df.select(
        *max_distance_df.columns[:4],
        ks_stat.alias("ks_stat"),
        "at_value",
        p_value.alias("p_value"),
    )
    return results_df.withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
