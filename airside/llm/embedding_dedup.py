"""Near-duplicate vector detection using a product-quantised index (IVF-PQ), verified by exact cosine similarity.

Every distinct vector is a member of one inverted list and a query against the lists that it probes. A list's members
and queries are split into blocks, so a task processes one bounded tile (a pair of blocks) at a time, regardless of skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from airside.functions.randomness import DEFAULT_SEED, random_bits
from airside.llm.components import (
    LINK_SCHEMA,
    condense_links,
    label_components,
    collapse_exact_duplicates,
    precedence,
)
from airside.llm.product_quantiser import Quantiser, l2_normalise
from airside.llm.ragged import from_bytes, from_lists, to_bytes, to_lists
from airside.llm.samples import bounded_sample
from airside.llm.scratch import Scratch
from airside.sources.tables import create_small_df
from airside.sources.workspace import materialize

BLOCK_VECTORS = 1024
# Tolerance for rounding error in the single-precision lookup-table distances.
_SLACK = 1e-2


def group_by_cosine_similarity(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 32_768,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group vectors by linking pairs with a cosine similarity of at least ``threshold``, with no false positives.

    Returns, per input row of ``vec_id`` and ``embedding``: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it represents the component).

    The index is trained on at most ``sample_size`` vectors but contains all of them. It has ``sqrt(n)`` lists, capped
    at one per 16 sampled vectors, and probes enough lists to achieve ``recall`` for pairs exactly at the threshold.
    Recall is higher for more similar pairs, and exact duplicates are always found.

    Vectors that are null, all zero, or contain a null or non-finite element are never linked. Each dimension gets its
    own index, so only vectors of the same dimension are linked. Duplicate rows link with each other. ``component_id``
    is null only if the component has no non-null id. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    spark = embeddings.sparkSession
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    items = embeddings.select(col("vec_id").cast("long"), vector)
    items = items.withColumn("digest", when(_is_finite_nonzero(vector), digest))
    items = items.withColumn("precedence", precedence("vec_id", "digest"))
    with Scratch(spark) as scratch:
        nodes = scratch.store(collapse_exact_duplicates(items, "embedding"))
        links = create_small_df(spark, [], LINK_SCHEMA)
        for dim, count in (
            nodes.groupBy(size(vector)).count().where("count > 1").collect()
        ):
            dim_nodes = nodes.where(size(vector) == dim).withColumn(
                "draw", random_bits("index", seed, "digest")
            )
            sample = _to_matrix(
                bounded_sample(dim_nodes, "draw", sample_size)
                .select(vector)
                .toArrow()["embedding"]
            )
            quantiser = Quantiser.fit(
                l2_normalise(sample), math.isqrt(count), threshold, recall
            )
            links = links.unionByName(
                _search(
                    scratch.store(_index_vectors(dim_nodes, quantiser)),
                    quantiser,
                    threshold,
                )
            )
        groups = label_components(items, nodes, scratch.store(links), scratch)
        return materialize(groups.select("vec_id", "n_links", "component_id", "kept"))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), -1)


def _index_vectors(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add each vector's ``probes``, ``codes`` and quantisation ``error``."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            probes, codes, errors = quantiser.encode(l2_normalise(_to_matrix(vectors)))
            fields = [
                to_lists(probes, np.int32),
                to_bytes(codes, np.arange(len(codes) + 1)),
                pa.array(errors),
            ]
            yield pa.StructArray.from_arrays(fields, ["probes", "codes", "error"])

    entry = arrow_udf(encode, "probes array<int>, codes binary, error float")(
        "embedding"
    )
    return nodes.withColumn("entry", entry).select(
        "node", "copies", "draw", "embedding", "entry.*"
    )


def _search(index: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Find links among all indexed vectors, replicating each row to the tiles where it is a member, a query or both."""
    probes = index.select("*", posexplode("probes").alias("probe", "list"))
    is_member = col("probe") == 0
    block_counts = probes.groupBy("list").agg(
        ceil(count_if(is_member) / BLOCK_VECTORS).alias("member_blocks"),
        ceil(count_if(~is_member) / BLOCK_VECTORS).alias("guest_blocks"),
    )
    member_blocks = col("member_blocks")
    query_blocks = col("guest_blocks")
    # The block counts are small enough to broadcast: one row per inverted list.
    tiles = probes.join(
        broadcast(block_counts.where(member_blocks > 0)), "list"
    ).select(
        *["list", "node", "copies", "embedding"],
        col("probes")[0].alias("home"),
        *[
            when(is_member, col(name)).alias(name)
            for name in ("probes", "codes", "error")
        ],
        when(is_member, pmod("draw", member_blocks))
        .otherwise(member_blocks + pmod("draw", query_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_member, member_blocks + query_blocks).otherwise(member_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        list_id, low, high = (scalar.as_py() for scalar in key)
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in (low, high)
        )
        if not (len(left) and len(right)):
            return condense_links(left, right, np.zeros((len(left), len(right)), bool))
        linked = _find_tile_links(quantiser, threshold, list_id, left, right)
        return condense_links(
            left, right, np.triu(linked, 1) if low == high else linked
        )

    return tiles.groupBy("list", "low", "high").applyInArrow(
        compare_blocks, LINK_SCHEMA
    )


def _find_tile_links(
    quantiser: Quantiser,
    threshold: float,
    list_id: int,
    members: pa.Table,
    queries: pa.Table,
) -> np.ndarray:
    """Return a boolean matrix of member-query links, excluding pairs that an earlier list reports.

    A lookup-table distance is off by at most the member's quantisation error, so candidate filtering drops no match.
    """
    query_vectors = l2_normalise(_to_matrix(queries["embedding"]))
    codes = from_bytes(members["codes"])[0].reshape(len(members), -1)
    max_distances = math.sqrt(2 - 2 * threshold) + _SLACK + members["error"].to_numpy()
    linked = (
        quantiser.distances(list_id, codes, query_vectors) <= max_distances[:, None]
    )

    query_list_ids = queries["home"].to_numpy()
    probed = np.zeros((len(members), len(quantiser.centres)), bool)
    np.put_along_axis(probed, _to_matrix(members["probes"]), True, axis=1)
    linked &= ~(probed[:, query_list_ids] & (query_list_ids < list_id))

    row_mask = linked.any(axis=1)
    column_mask = linked.any(axis=0)
    cosines = (
        l2_normalise(_to_matrix(members["embedding"])[row_mask])
        @ query_vectors[column_mask].T
    )
    linked[np.ix_(row_mask, column_mask)] &= cosines >= threshold
    return linked
