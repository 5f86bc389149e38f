"""Feature standardization using the population standard deviation, fitted once and reused unchanged."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, posexplode

from airside.functions.aggregates import deviation

_PRECISION_BITS = 34


def _round_stats(mean: float, stddev: float) -> tuple[float, float]:
    """Round both statistics at about the tenth significant digit of the standard deviation.

    Their low-order bits depend on partitioning, and that noise is enough to change the fitted trees.
    """
    unit = math.ldexp(1.0, math.frexp(stddev)[1] - _PRECISION_BITS)
    return mean - math.remainder(mean, unit), stddev - math.remainder(stddev, unit)


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as ``(value - mean) / stddev``.

    Features that were constant during fitting map to 0. Nulls also map to 0, which amounts to mean imputation.
    MLlib's scaler is not used because it divides by the sample standard deviation and cannot skip nulls.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        # One group per feature keeps the generated code small enough to be compiled, unlike a column per feature.
        exploded_df = df.select(
            posexplode(array(*[col(name).cast("double") for name in features]))
        )
        stats_by_index = dict(
            exploded_df.groupBy("pos")
            .agg(array(avg("col"), deviation("col")))
            .collect()
        )
        stats = [
            stats_by_index.get(index, (None, 0.0)) for index in range(len(features))
        ]
        means, stddevs = zip(
            *[_round_stats(mean or 0.0, stddev) for mean, stddev in stats]
        )
        return cls(list(features), list(means), list(stddevs))

    def _expressions(self) -> list[str]:
        return [
            f"coalesce((`{name}` - ({mean!r}D)) / {stddev!r}D, 0D)" if stddev else "0D"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def columns(self) -> dict[str, Column]:
        """Return the standardized columns keyed by feature name, for ``withColumns``."""
        return {
            name: expr(expression)
            for name, expression in zip(self.features, self._expressions())
        }

    def vector(self) -> Column:
        """Return the standardized features as a single array column."""
        return expr(f"array({', '.join(self._expressions())})")
