"""Exact-size samples, splits and folds that depend only on the row keys and a seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from airside.functions.randomness import random_below, random_bits, random_fraction
from airside.operators.ordering import (
    SLICE_COLUMN,
    SLICE_OFFSET_COLUMN,
    compute_slice_offsets,
)
from airside.session import shuffle_partitions
from airside.sources.workspace import materialize

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.3
NUM_FOLDS = 5

_SLICES_PER_PARTITION = 16


def _assign_random_slices(df: DataFrame, random_key: Column) -> DataFrame:
    """Assign slices by the leading bits of ``random_key``. The key is uniform, so the slices are balanced."""
    slice_bits = (
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    return df.withColumn("_draw", random_key).withColumn(
        SLICE_COLUMN, shiftright("_draw", 64 - slice_bits)
    )


def _with_positions(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str],
) -> DataFrame:
    rank_in_slice = row_number().over(
        Window.partitionBy(*strata, SLICE_COLUMN).orderBy("_draw", *key_cols)
    )
    ranked_df = sliced_df.join(offsets_df, [*strata, SLICE_COLUMN]).withColumn(
        "position", col(SLICE_OFFSET_COLUMN) + rank_in_slice - 1
    )
    return ranked_df.select(*sliced_df.drop("_draw", SLICE_COLUMN).columns, "position")


def shuffle_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    strata: Sequence[str] = (),
    purpose: str = "shuffle",
) -> DataFrame:
    """Add each row's 0-based ``position`` in a random permutation of its stratum. ``key_cols`` identify a row."""
    sliced_df = _assign_random_slices(df, random_bits(purpose, seed, *key_cols))
    return _with_positions(
        sliced_df, compute_slice_offsets(sliced_df, strata), key_cols, strata
    )


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    size: int,
    seed: int,
    purpose: str = "sample",
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if there are fewer, and add their ``position``.

    Only slices that contain sampled rows are shuffled.
    """
    sliced_df = _assign_random_slices(df, random_bits(purpose, seed, *key_cols))
    # The broadcast holds at most 32 rows per shuffle partition.
    offsets_df = broadcast(
        compute_slice_offsets(sliced_df).where(col(SLICE_OFFSET_COLUMN) < size)
    )
    return _with_positions(sliced_df, offsets_df, key_cols, ()).where(
        col("position") < size
    )


def with_split(
    df: DataFrame,
    seed: int,
    test_fraction: float = TEST_FRACTION,
    key_col: str = "flight_id",
) -> DataFrame:
    """Add ``data_split``, which is ``TEST`` with probability ``test_fraction`` and ``TRAIN`` otherwise."""
    if not 0 <= test_fraction <= 1:
        raise ValueError("The test share must lie between 0 and 1")
    is_test = random_fraction("split", seed, key_col) < test_fraction
    return df.withColumn("data_split", when(is_test, TEST).otherwise(TRAIN))


def is_training() -> Column:
    """Return a predicate for rows that :func:`with_split` assigned to the training set."""
    return col("data_split") == TRAIN


def with_folds(
    df: DataFrame,
    label_col: str,
    seed: int,
    folds: int = NUM_FOLDS,
    key_col: str = "flight_id",
) -> DataFrame:
    """Add a 1-based stratified ``fold``. Within each class, fold sizes differ by at most one."""
    shuffled_df = shuffle_rows(df, [key_col], seed, strata=[label_col], purpose="folds")
    return shuffled_df.withColumn(
        "fold", (col("position") % folds + 1).cast("int")
    ).drop("position")


def count_binary(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def undersample(
    df: DataFrame, label_col: str, seed: int, key_col: str = "flight_id"
) -> DataFrame:
    """Keep all positives (label 1) and sample as many negatives (label 0), or all negatives if there are fewer."""
    positives = df.where(col(label_col) == 1)
    negatives = sample_rows(
        df.where(col(label_col) == 0), [key_col], positives.count(), seed, "undersample"
    )
    return positives.unionByName(negatives.drop("position"))


def _sample_distinct_indices(
    population_size: int, size: int, seed: int, replicate: Column
) -> Column:
    """Return an array of ``size`` distinct random indices below ``population_size``, using Floyd's algorithm."""

    def append_index(acc: Column, max_index: Column) -> Column:
        index = random_below(max_index + 1, "replicate", seed, replicate, max_index)
        return array_append(
            acc, when(array_contains(acc, index), max_index).otherwise(index)
        )

    upper_bounds = sequence(
        lit(population_size - size).cast("long"), lit(population_size - 1).cast("long")
    )
    return aggregate(upper_bounds, array().cast("array<long>"), append_index)


def replicate_means(
    df: DataFrame,
    value_col: str,
    replicates: int,
    size: int,
    seed: int,
    key_col: str = "flight_id",
) -> DataFrame:
    """Compute the means of ``replicates`` independent samples, each of ``size`` distinct rows with non-null values.

    Returns a 1-based ``replicate_no``, the sorted ``members`` and their ``sample_mean``. Each replicate
    first samples population indices. The distinct indices are then mapped to a single random sample
    of that many rows, which gives the same distribution without shuffling the rest of the table.
    """
    population_df = df.select(key_col, value_col).where(isnotnull(value_col))
    n = population_df.count()
    replicates_df = df.sparkSession.range(1, replicates + 1 if n else 1).selectExpr(
        "int(id) AS replicate_no"
    )
    indices = _sample_distinct_indices(n, min(size, n), seed, col("replicate_no"))
    indices_df = materialize(replicates_df.withColumn("place", explode(indices)))
    positions_df = shuffle_rows(
        indices_df.select("place").distinct(), ["place"], seed, purpose="seats"
    )
    sample_df = sample_rows(population_df, [key_col], replicates * size, seed, "pool")

    sample = col("drawn")
    return (
        indices_df.join(positions_df.join(sample_df, "position"), "place")
        .groupBy("replicate_no")
        .agg(sort_array(collect_list(struct(key_col, value_col))).alias("drawn"))
        .select(
            "replicate_no",
            sample[key_col].alias("members"),
            (
                aggregate(sample[value_col], lit(0.0), lambda acc, x: acc + x)
                / F.size(sample)
            ).alias("sample_mean"),
        )
    )
