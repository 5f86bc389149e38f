"""Consistent sharding using a lookup table populated round-robin (Maglev hashing, Eisenbud et al. 2016).

Shards get equal shares of the table to within one slot. Adding or removing a shard reassigns few unrelated rows.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, posexplode

from airside.functions.constants import typed_literal
from airside.functions.randomness import DEFAULT_SEED, random_bits

TABLE_SIZE = 65_537
# The table size is capped because it is broadcast. 100 slots per shard keeps shards balanced to within 1%.
MAX_TABLE_SIZE = 5_000_000


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. ``size`` is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def assign_slots(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the data and the order of ``shards``.

    Listing a shard multiple times increases its weight proportionally.
    """
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size:
        raise ValueError(f"A table of {size} slots takes 1 to {size} shards")
    preferences = {shard: _slot_permutation(shard, size) for shard in shards}
    slot_to_shard = [None] * size
    for shard in islice(cycle(sorted(shards)), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def build_lookup_table(
    spark: SparkSession, shards: Sequence[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the :func:`assign_slots` mapping as a DataFrame with ``slot`` and ``shard`` columns."""
    slot_to_shard = typed_literal(assign_slots(shards, size), "array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key_cols: Sequence[str] = ("doc_id",),
    size: int = TABLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hash each row's key to a ``slot`` and look up its ``shard``, using a broadcast join to avoid a shuffle.

    Rows with equal keys, including null keys, share a shard. Existing ``slot`` and ``shard`` columns are replaced.
    """
    slot = pmod(random_bits("shard", seed, *key_cols), lit(size)).cast("int")
    hashed_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = build_lookup_table(df.sparkSession, shards, size)
    return hashed_df.join(broadcast(lookup_df), hashed_df.slot == lookup_df.slot).drop(
        lookup_df.slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` partitioned by shard, overwriting any existing output.

    Oversized shards are split across multiple tasks. Returns the stored table.
    """
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, mode="overwrite", partitionBy="shard")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
