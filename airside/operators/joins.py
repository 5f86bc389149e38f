"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from airside.functions.aggregates import total
from airside.session import shuffle_partitions
from airside.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Used when the session sets no threshold. Higher than Spark's default because sizes are measured, not estimated.
DEFAULT_BROADCAST_LIMIT = "64m"
# Used when automatic broadcasts are disabled, so tiny lookups such as carrier codes still avoid a shuffle.
CONSERVATIVE_BROADCAST_LIMIT = 1 << 20

# A key is hot when it accounts for this fraction of the rows, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005
# Salts are hash-partitioned, so several are needed per partition to balance the load.
_SALTS_PER_PARTITION = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT)
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    if int(number) < 0:
        return CONSERVATIVE_BROADCAST_LIMIT
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def measure_bytes(rows: DataFrame) -> int:
    """Return the in-memory size in bytes of a DataFrame of numeric, date, string and numeric array columns."""
    size = count("*") * 8 * (len(rows.columns) + 1)
    for column in rows.schema:
        if isinstance(column.dataType, StringType):
            size += total(octet_length(column.name))
        elif isinstance(column.dataType, ArrayType):
            size += 8 * total(array_size(column.name))
    return rows.agg(size).first()[0]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key and a measured size.

    ``picks`` maps column names to post-join expressions that extract only the part a fact row needs.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_bytes: int
    picks: Mapping[str, Column] = field(default_factory=dict, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        materialized_df = materialize(rows)
        return cls(materialized_df, tuple(keys), measure_bytes(materialized_df))

    def attach(self, fact_df: DataFrame, spread_by: str) -> DataFrame:
        """Left join the lookup onto ``fact_df``, leaving its columns null for unmatched rows.

        A lookup within the broadcast threshold is broadcast to avoid shuffling the fact table. A larger
        one uses a sort-merge join, with hot keys salted by a hash of the ``spread_by`` column.
        """
        return join_lookups(fact_df, [self], spread_by)


def join_lookups(
    fact_df: DataFrame, lookups: Sequence[Lookup], spread_by: str
) -> DataFrame:
    """Left join several lookups as in :meth:`Lookup.attach`. Hot keys are detected on ``fact_df`` before any join."""
    broadcast_limit = get_broadcast_limit(fact_df.sparkSession)
    joined_df = fact_df
    # Join large lookups with few columns first, so that the rows are still narrow when they are shuffled.
    for lookup in sorted(
        lookups,
        key=lambda lookup: (
            lookup.n_bytes <= broadcast_limit,
            len(lookup.rows.columns),
        ),
    ):
        if lookup.n_bytes <= broadcast_limit:
            joined_df = joined_df.join(
                broadcast(lookup.rows), list(lookup.keys), "left"
            )
        else:
            joined_df = _salted_join(
                joined_df, lookup, _has_hot_key(fact_df, lookup.keys), spread_by
            )
        if lookup.picks:
            joined_df = joined_df.withColumns(dict(lookup.picks))
    return joined_df


def _has_hot_key(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the frequent join keys of ``fact_df``, which may be null. Needs no shuffle."""
    key_hash = xxhash64(
        *[col(key).try_cast(fact_df.schema[key].dataType) for key in keys]
    )
    return key_hash.isin(
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )


def _salted_join(
    fact_df: DataFrame, lookup: Lookup, is_hot: Column, spread_by: str
) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(fact_df.sparkSession)
    fact_salt = when(is_hot, pmod(F.hash(spread_by), lit(n_salts))).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted_lookup_df = lookup.rows.withColumn("_salt", lookup_salts).hint("merge")
    return (
        fact_df.withColumn("_salt", fact_salt)
        .join(salted_lookup_df, [*lookup.keys, "_salt"], "left")
        .drop("_salt")
    )


def add_missing_labels(
    results_df: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Left join the results onto a fixed list of labels, so that each missing label gets a row of nulls."""
    labels_df = results_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
    return labels_df.join(results_df, column, "left")
