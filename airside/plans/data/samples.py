"""Random samples and splits, deterministic for a given seed regardless of input order or partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from airside.functions.nulls import all_not_null
from airside.functions.randomness import DEFAULT_SEED
from airside.operators.sampling import (
    TEST_FRACTION,
    sample_rows,
    undersample,
    with_split,
)
from airside.sources.tables import read_table
from airside.sources.workspace import materialize


def sample_flights(
    spark: SparkSession, data_dir: str, *, size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` flights, or all if there are fewer, numbered from 1 in random order."""
    sample = sample_rows(
        read_table(spark, data_dir, "flights"), ["flight_id"], size, seed
    )
    sample_pos = (col("position") + 1).cast("int").alias("sample_pos")
    return sample.select("flight_id", sample_pos, "dep_delay", "distance", "air_time")


def sample_city_days(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample (destination city, date) pairs with their mean delays, for use in weather lookups.

    Pairs are sampled uniformly, regardless of flight count. Sampled pairs with a null mean are dropped
    without resampling.
    """
    key_cols = ["dest_city_name", "fl_date"]
    mean_delays = (
        read_table(spark, data_dir, "flights")
        .where(all_not_null(*key_cols))
        .groupBy(*key_cols)
        .agg(
            avg("dep_delay").alias("avg_dep_delay"),
            avg("arr_delay").alias("avg_arr_delay"),
        )
    )
    return (
        sample_rows(materialize(mean_delays), key_cols, size, seed)
        .drop("position")
        .dropna()
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each flight to the ``train`` or ``test`` split."""
    split_df = with_split(read_table(spark, data_dir, "flights"), seed, test_share)
    return split_df.select("flight_id", "data_split", "cancelled")


def undersample_cancellations(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes by keeping all cancelled flights and randomly undersampling the rest to match."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "fl_date", "op_unique_carrier", "cancelled"
    )
    return undersample(flights, "cancelled", seed)
