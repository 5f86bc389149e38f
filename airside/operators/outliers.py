"""Outlier rules. Each is fitted once and then applied as a filter that is pushed down to the Parquet scan."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, zeroifnull

from airside.functions.aggregates import deviation
from airside.operators.frequencies import Frequencies

Z_SCORE_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5

# Excludes values exactly on the limit, regardless of floating-point rounding in the standard deviation.
_BOUNDARY_SHRINK_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class ZScoreRule:
    """Keeps values less than ``limit`` population standard deviations from the mean, or all values if constant."""

    mean: float
    deviation: float
    limit: float = Z_SCORE_THRESHOLD

    @classmethod
    def fit(
        cls, df: DataFrame, value: Column, limit: float = Z_SCORE_THRESHOLD
    ) -> "ZScoreRule":
        mean, stddev = df.agg(avg(value), deviation(value)).first()
        return cls(mean or 0.0, stddev, limit)

    def score(self, value: Column) -> Column:
        return (value - self.mean) / self.deviation if self.deviation else lit(0.0)

    def keeps(self, value: Column) -> Column:
        if not self.deviation:
            return value.isNotNull()
        margin = self.limit * self.deviation * _BOUNDARY_SHRINK_FACTOR
        return (value > self.mean - margin) & (value < self.mean + margin)


@dataclass(frozen=True)
class Fences:
    """Tukey's fences: keeps values within ``IQR_MULTIPLIER`` interquartile ranges of the quartiles, inclusive."""

    lower: Column
    upper: Column

    @classmethod
    def around(cls, q1: Column, q3: Column) -> "Fences":
        margin = IQR_MULTIPLIER * (q3 - q1)
        return cls(q1 - margin, q3 + margin)

    def keeps(self, value: Column) -> Column:
        return value.between(self.lower, self.upper)


def is_within_iqr(value: Column) -> Column:
    """Check whether a value lies strictly between the ``q1`` and ``q3`` of its row."""
    return (value > col("q1")) & (value < col("q3"))


def fit_outlier_rules(frequencies: Frequencies) -> tuple[ZScoreRule, Fences]:
    """Fit the z-score and IQR rules to the frequencies of an ungrouped measure."""
    summary = frequencies.summary().select("mean", "m2", "q1", "q3").first()
    q1, q3 = (lit(quartile).cast("double") for quartile in (summary.q1, summary.q3))
    return ZScoreRule(summary.mean or 0.0, math.sqrt(summary.m2 or 0.0)), Fences.around(
        q1, q3
    )


def group_by_cleaning_method(frequencies: Frequencies, *methods: str) -> Frequencies:
    """Group an ungrouped measure by ``cleaning`` method: ``all`` (unfiltered), ``zscore`` or ``iqr``."""
    z_rule, fences = fit_outlier_rules(frequencies)
    value = col("value")
    filters = {
        "all": lit(True),
        "zscore": z_rule.keeps(value),
        "iqr": fences.keeps(value),
    }
    return frequencies.variants(
        "cleaning", {method: filters[method] for method in methods}
    )


def drop_iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows outside the IQR fences and add ``lower_fence`` and ``upper_fence``."""
    _, fences = fit_outlier_rules(Frequencies.of(df, column))
    inliers = df.where(fences.keeps(col(column)))
    return inliers.withColumns(
        {"lower_fence": fences.lower, "upper_fence": fences.upper}
    )


def fit_delay_rule(flights: DataFrame, limit: float = Z_SCORE_THRESHOLD) -> ZScoreRule:
    """Fit the z-score rule applied to arrival delay before training. Flights that never arrived count as on time."""
    return ZScoreRule.fit(flights, zeroifnull("arr_delay"), limit)


def drop_delay_outliers(
    flights: DataFrame, limit: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Keep the flights that pass the rule from :func:`fit_delay_rule` and add their ``z_score``."""
    rule = fit_delay_rule(flights, limit)
    delay = col("arr_delay")
    inliers = flights.where(rule.keeps(delay) | (delay.isNull() & rule.keeps(lit(0.0))))
    return inliers.withColumn("z_score", rule.score(zeroifnull(delay)))
