"""Explode each row into several, so that multiple groupings can be computed in a single scan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that yields one row per variant, with the variants' keys as columns."""
    structs = [
        struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))


def explode_origin_and_dest(*attributes: str) -> Column:
    """Return a generator column that yields one row for a trip's origin and one for its destination.

    ``explode_origin_and_dest("airport_id")`` yields ``is_arrival`` and ``airport_id``, which is taken from
    ``origin_airport_id`` and then from ``dest_airport_id``.
    """
    return explode_variants(
        {
            "is_arrival": lit(prefix == "dest"),
            **{name: col(f"{prefix}_{name}") for name in attributes},
        }
        for prefix in ("origin", "dest")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
