"""The training data format shared by all models.

*Points* are rows with a unique ``id``, a ``vector`` of standardized features and a ``label``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airside.ml.scaling import Scaler
from airside.operators.sampling import TEST_FRACTION, is_training, with_split
from airside.sources.workspace import materialize

ROWS_PER_PARTITION = 100_000
# Minimum partition count when fitting a single model, so that the fit can use this many cores.
SINGLE_FIT_PARTITIONS = 8


def to_points(
    df: DataFrame, scaler: Scaler, label: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert flights to points, passing through the columns in ``keep``."""
    label_cols = [col(label).alias("label")] if label else []
    return df.select(
        col("flight_id").alias("id"),
        scaler.vector().alias("vector"),
        *label_cols,
        *keep,
    )


def with_mllib_features(points: DataFrame) -> DataFrame:
    """Add a ``features`` column containing ``vector`` as an MLlib vector."""
    return points.withColumn("features", array_to_vector("vector"))


def repartition_deterministically(
    points: DataFrame, n_rows: int, min_partitions: int
) -> DataFrame:
    """Materialize points with partitioning and row order determined only by their ids.

    MLlib draws bootstrap samples and split candidates by row position, so this makes training reproducible.
    """
    n_partitions = max(math.ceil(n_rows / ROWS_PER_PARTITION), min_partitions)
    return materialize(
        points.select("id", "vector", "label")
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )


@dataclass(frozen=True)
class SplitPoints:
    """Points with a ``data_split`` column, standardized by a scaler fitted on the training set only."""

    points: DataFrame
    scaler: Scaler

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        seed: int,
        test_share: float = TEST_FRACTION,
    ) -> "SplitPoints":
        """Materialize the examples, since they are read repeatedly, and split them into training and holdout sets."""
        return cls.of_stored(materialize(examples), features, label, seed, test_share)

    @classmethod
    def of_stored(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        seed: int,
        test_share: float = TEST_FRACTION,
    ) -> "SplitPoints":
        """Split examples that are already materialized or otherwise cheap to re-read."""
        split_df = with_split(examples, seed, test_share)
        scaler = Scaler.fit(split_df.where(is_training()), features)
        return cls(to_points(split_df, scaler, label, keep=["data_split"]), scaler)

    @property
    def training(self) -> DataFrame:
        return self.points.where(is_training())

    @property
    def holdout(self) -> DataFrame:
        return self.points.where(~is_training())
