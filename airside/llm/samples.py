"""Bounded-size sampling for fitting classifiers and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def bounded_sample(df: DataFrame, hash_col: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``hash_col``, a uniform 64-bit hash, in ascending order.

    Rows are prefiltered on the hash, so tasks emit about ``2 * size`` rows in total regardless of the task count.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates_df = (
        df.where(col(hash_col) < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates_df.orderBy(hash_col).limit(size)
