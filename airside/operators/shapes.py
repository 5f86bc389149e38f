"""Compute the data for distribution plots: histogram, box plot, density curve and Q-Q plot."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    greatest,
    lit,
    regr_slope,
    sequence,
    size,
    when,
)

from airside.functions.aggregates import total
from airside.functions.constants import typed_literal
from airside.functions.distributions import normal_quantile
from airside.operators.frequencies import QUARTILES, Frequencies, quantile
from airside.operators.outliers import Fences

MIN_DENSITY = 1e-12
DENSITY_MARGIN_BANDWIDTHS = 3


def _ceil_to_double(exact: Fraction) -> float:
    nearest = float(exact)
    return nearest if nearest >= exact else math.nextafter(nearest, math.inf)


def histogram(frequencies: Frequencies, bins: int) -> DataFrame:
    """Count an ungrouped measure in equal-width bins from its minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last one also includes the maximum. Edges are computed as exact
    fractions, so rounding never assigns a value on an edge to the previous bin.
    """
    min_value, max_value = frequencies.rows.agg(F.min("value"), F.max("value")).first()
    n_rows = 0 if min_value is None else bins
    start, end = Fraction(min_value or 0), Fraction(max_value or 0)
    if start == end:
        start, end = start - Fraction(1, 2), end + Fraction(1, 2)
    edges = typed_literal(
        [_ceil_to_double(start + (end - start) * i / bins) for i in range(bins + 1)],
        "array<double>",
    )

    bin_no = col("bin_no")
    bin_index = size(
        F.filter(F.slice(edges, 2, bins - 1), lambda edge: edge <= col("value"))
    )
    binned_df = frequencies.rows.select(bin_index.alias("bin_no"), "weight")
    all_bins_df = frequencies.rows.sparkSession.range(n_rows, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy(bin_no)
        .agg(F.sum("weight").alias("n"))
        .select(
            bin_no,
            edges[bin_no].alias("bin_low"),
            edges[bin_no + 1].alias("bin_high"),
            "n",
        )
    )


def box_summary(frequencies: Frequencies) -> DataFrame:
    """Compute box plot statistics per group: count, quartiles, whiskers and outlier counts."""
    value, weight = col("value"), col("weight")
    fences = Fences.around(col("q1"), col("q3"))
    inlier_value = when(fences.keeps(value), value)
    return (
        frequencies.with_summary(*QUARTILES)
        .rows.groupBy(*frequencies.keys)
        .agg(
            F.sum(weight).alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            total(when(value < fences.lower, weight)).alias("n_low_outliers"),
            total(when(value > fences.upper, weight)).alias("n_high_outliers"),
        )
    )


def density_curve(frequencies: Frequencies, n_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group on an evenly spaced grid, using Scott's bandwidth.

    Groups with fewer than two distinct values are omitted.
    """
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    margin = DENSITY_MARGIN_BANDWIDTHS * bandwidth
    grid_df = (
        frequencies.with_summary("n", "sd", "min", "max")
        .rows.where(col("sd") > 0)
        .withColumn("bandwidth", col("sd") * col("n") ** (-1 / 5))
        .withColumn("start", col("min") - margin)
        .withColumn("step", (col("max") + margin - start) / (n_points - 1))
        .withColumn("grid_no", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", start + col("grid_no") * step)
    )
    z = (col("x") - col("value")) / bandwidth
    density = F.sum(col("weight") / col("n") * exp(-z * z / 2) / bandwidth) / math.sqrt(
        math.tau
    )
    return grid_df.groupBy(*frequencies.keys, "grid_no").agg(
        F.max("x").alias("x"),
        when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        F.max(bandwidth).alias("bandwidth"),
    )


def normal_qq(frequencies: Frequencies) -> DataFrame:
    """Compute normal Q-Q points for percentiles 1 to 99 per group, along with the fitted line."""
    p = col("pct") / 100
    quantiles_df = (
        frequencies.ranked()
        .withColumn("pct", explode(sequence(lit(1), lit(99))))
        .groupBy(*frequencies.keys, "pct")
        .agg(quantile(p).alias("sample_quantile"))
        .select(
            *frequencies.keys,
            "pct",
            normal_quantile(p).alias("normal_quantile"),
            "sample_quantile",
        )
    )
    group_window = Window.partitionBy(*frequencies.keys)
    slope = greatest(
        regr_slope("sample_quantile", "normal_quantile").over(group_window), lit(0.0)
    )
    # The normal quantiles are symmetric about 0, so the intercept is the mean of the sample quantiles.
    return quantiles_df.withColumn(
        "fitted",
        avg("sample_quantile").over(group_window) + slope * col("normal_quantile"),
    )
