"""A salted join for skewed data with any number of hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from airside.session import shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join key to spread it across partitions.

    The salt is a hash of ``salt_by``, and each lookup row is replicated once per salt that occurs with its key.
    A rare key therefore needs only one copy, and hot keys, including null, need not be known in advance.
    """
    salt = pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup = salted_df.select(key, "_salt").distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")
