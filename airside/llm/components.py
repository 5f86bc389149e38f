"""Duplicate clustering using the connected components of a similarity graph.

Exact duplicates are first collapsed into one node with a ``copies`` count. Links between nodes follow
``LINK_SCHEMA``: ``node`` is connected to ``other``, and the row represents ``n_links`` of its direct links. This
lets a task that finds a million links among a thousand nodes emit only a thousand rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from airside.llm.hot_keys import salted_join
from airside.llm.scratch import Scratch

LINK_SCHEMA = "node long, other long, n_links long"


def _orient_edges(links: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``other``, without self-loops."""
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    return edges.where("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.select(posexplode(array("node", "other")).alias("end", "node"))
    degree = nodes.groupBy("node").agg(
        count("*").alias("n_edges"), count_if(col("end") == 0).alias("n_downward")
    )
    return not degree.where("n_edges > 1 AND n_downward > 0").count()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` linked to another node to its ``root``, the smallest node in its connected component.

    A node's parent is its smallest neighbour. Each iteration points nodes at their grandparents and moves their
    other edges to their parents, shrinking paths by a constant factor until the graph is a star forest.
    """
    edges = scratch.store(_orient_edges(links, "node", "other"))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        joined = salted_join(
            edges, parents.toDF("other", "above"), "other", "node", "left"
        ).join(parents, "node")
        new_src = when(col("other") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = scratch.store(
            _orient_edges(joined, new_src, coalesce("above", "other"))
        )
    node_roots = edges.toDF("node", "root")
    return node_roots.union(
        node_roots.select(col("root").alias("node"), "root").distinct()
    )


def _find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in a single task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def condense_links(left: pa.Table, right: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce an adjacency matrix between two ``(node, copies)`` tables to one ``LINK_SCHEMA`` row per linked node."""
    nodes, node_indices = np.unique(
        np.concatenate([left["node"], right["node"]]), return_inverse=True
    )
    rows, columns = np.nonzero(adjacency)
    src = node_indices[rows]
    dst = node_indices[len(left) + columns]
    n_links = np.bincount(src, right["copies"].to_numpy()[columns], len(nodes))
    n_links += np.bincount(dst, left["copies"].to_numpy()[rows], len(nodes))
    roots = nodes[_find_local_roots(len(nodes), src, dst)]
    return pa.table(
        {"node": nodes, "other": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def precedence(id_col: str, hash_col: str) -> Column:
    """Return the sort key for choosing a group's canonical item: smallest id, nulls last, then content hash."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        col(hash_col).alias("content"),
    )


def collapse_exact_duplicates(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``digest`` into nodes with an id, ``copies`` count, minimum ``precedence`` and ``extra_cols``.

    Node ids are only stable once the result has been materialised.
    """
    deduplicated = items.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("precedence").alias("first"),
        *[first(c).alias(c) for c in extra_cols]
    )
    return deduplicated.where(col("digest").isNotNull()).withColumn(
        "node", monotonically_increasing_id()
    )


def label_components(
    items: DataFrame, nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to items. Items without a node form singleton components."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_roots = nodes.join(degrees, "node", "left").join(
        connected_components(links, scratch), "node", "left"
    )
    node_roots = scratch.store(
        node_roots.select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    canonical_items = node_roots.groupBy("root").agg(F.min("first").alias("leader"))
    digest_labels = salted_join(node_roots, canonical_items, "root", "digest").select(
        "digest", "n_links", "leader"
    )
    canonical = coalesce("leader", "precedence")
    return salted_join(
        items, digest_labels, "digest", "precedence", "left"
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": canonical["id"],
            "kept": canonical == col("precedence"),
        }
    )
