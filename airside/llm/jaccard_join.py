"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under several global orderings.

1. Count shingles across the corpus and build several orderings, rare shingles first. Deduplicate identical sets.
2. Index each set by its prefix in the first ordering.
3. Generate candidate pairs from sets that share an infrequent shingle. A pair must also share a prefix shingle in
   every other ordering before its full sets are fetched and compared.
4. Group sets that share a frequent shingle into a *hot bucket* (the ``crowd`` column), typically near-duplicates or
   pages from one template. Hot buckets are never expanded into pairs. They are split into blocks, and tasks apply
   the same filters to two blocks at a time.
"""

from dataclasses import replace
from fractions import Fraction
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airside.llm.components import (
    LINK_SCHEMA,
    connected_components,
    label_components,
    collapse_exact_duplicates,
    precedence,
)
from airside.llm.corpus_counts import map_with_counts
from airside.llm.hot_keys import salted_join
from airside.llm.scratch import Scratch
from airside.llm.shingle_sets import ShingleSimilarity
from airside.sources.workspace import materialize

# A prefix shingle with more postings than this forms a hot bucket. Like the sizes below, it does not affect results.
MAX_POSTINGS_PER_SHINGLE = 8
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 19
# About 20 counters per shingle. A hash collision only overestimates a shingle's frequency.
_KEY_BITS = 24


def group_by_jaccard_similarity(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Group documents by linking every pair whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns, per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of directly linked rows) and ``kept`` (whether it represents the component).

    A-Z is lower-cased, and shingles are compared by 64-bit hashes. A text of fewer than ``width`` words is one
    shingle. Null and blank texts are never linked. Duplicate rows count as separate documents, so they link with each
    other and get identical results. ``component_id`` is null only if the component has no non-null id. Other columns
    are ignored.
    """
    groups = _group_documents(
        documents, _build_similarity(width, threshold, n_orders), count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`group_by_jaccard_similarity`.

    Rows with the same id and text are deduplicated even if the text is blank.
    """
    groups = _group_documents(
        documents, _build_similarity(width, threshold, n_orders), count_links=False
    )
    join_keys = ["id_hash", "text_hash"]
    id_hash = xxhash64(col("doc_id").cast("long")).alias("id_hash")
    keyed_docs = documents.select(
        id_hash, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    representatives = groups.where("kept").select(id_hash, "text_hash")
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(representatives, join_keys, "left_semi")
        .select("row.*")
    )


def _build_similarity(width: int, threshold: float, n_orders: int) -> ShingleSimilarity:
    if width < 1 or n_orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and n_orders must be positive, and threshold above 0 and at most 1"
        )
    return ShingleSimilarity(
        width, Fraction(threshold).limit_denominator(10**6), n_orders
    )


def _group_documents(
    documents: DataFrame, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    with Scratch(documents.sparkSession) as scratch:
        profiles = map_with_counts(
            texts,
            similarity.sets,
            similarity.profiles,
            similarity.profile_schema,
            _KEY_BITS,
        )
        profiles = scratch.store(profiles).withColumn(
            "precedence", precedence("doc_id", "text_hash")
        )
        nodes = scratch.store(
            collapse_exact_duplicates(
                profiles, "n_shingles", "n_unique", "shingles", *similarity.prefixes
            )
        )

        postings = nodes.select(
            "node", "n_shingles", explode(similarity.prefixes[0]).alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("n_sets"), F.min("node").alias("other")
        )
        postings = scratch.store(
            salted_join(postings, shingle_stats.where("n_sets > 1"), "shingle", "node")
        )
        is_hot = col("n_sets") > MAX_POSTINGS_PER_SHINGLE
        hot_buckets = connected_components(postings.where(is_hot), scratch).toDF(
            "node", "crowd"
        )

        links = _find_pair_links(
            postings.where(~is_hot), nodes, hot_buckets, similarity
        ).unionByName(
            _find_hot_bucket_links(
                scratch.store(nodes.join(hot_buckets, "node")),
                similarity,
                count_links,
                scratch,
            )
        )
        groups = label_components(profiles, nodes, scratch.store(links), scratch)
        return materialize(
            groups.select(
                "doc_id", "text_hash", "n_shingles", "component_id", "n_links", "kept"
            )
        )


def _meets_threshold(
    similarity: ShingleSimilarity, shingles: Column, other: Column
) -> Column:
    """Check whether two shingle sets reach the Jaccard threshold ``t``.

    Rewrites ``overlap / (size_sum - overlap) >= t`` as ``overlap / size_sum >= t / (1 + t)`` to intersect only once.
    """
    rescaled = replace(
        similarity, threshold=similarity.threshold / (1 + similarity.threshold)
    )
    overlap = size(array_intersect(shingles, other)).cast("long")
    return rescaled.reaches(overlap, size(shingles).cast("long") + size(other))


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` onto both sides of each (``node``, ``other``) pair, as the structs ``a`` and ``b``."""
    attrs = nodes.select("node", struct(*columns))
    return (
        pairs.select("node", "other")
        .join(attrs.toDF("node", "a"), "node")
        .join(attrs.toDF("other", "b"), "other")
    )


def _find_pair_links(
    postings: DataFrame,
    nodes: DataFrame,
    hot_buckets: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Find links between sets that are not in the same hot bucket.

    Expects at most ``MAX_POSTINGS_PER_SHINGLE`` postings per shingle.
    """
    sets = sort_array(collect_list(struct("n_shingles", "node"))).alias("sets")
    posting_lists = postings.groupBy("shingle").agg(sets).select("sets").distinct()
    a, b = col("a"), col("b")
    pairs = posting_lists.withColumn("a", explode("sets")).withColumn(
        "b", explode("sets")
    )
    pairs = pairs.where((a < b) & similarity.reaches(a.n_shingles, b.n_shingles))
    pairs = pairs.select(a.node.alias("node"), b.node.alias("other")).distinct()

    other_prefixes = similarity.prefixes[1:]
    in_same_bucket = coalesce(a.crowd == b.crowd, lit(False))
    candidates = _join_pair_attributes(
        pairs, nodes.join(hot_buckets, "node", "left"), "crowd", *other_prefixes
    ).where(
        reduce(
            and_,
            [size(array_intersect(a[name], b[name])) > 0 for name in other_prefixes],
            ~in_same_bucket,
        )
    )
    matches = _join_pair_attributes(candidates, nodes, "shingles", "copies").where(
        _meets_threshold(similarity, a.shingles, b.shingles)
    )
    symmetric_links = [
        _link_struct("node", "other", b.copies),
        _link_struct("other", "node", a.copies),
    ]
    return matches.select(inline(array(*symmetric_links)))


def _link_struct(node: str, other: str, n_links: Column) -> Column:
    return struct(
        col(node).alias("node"), col(other).alias("other"), n_links.alias("n_links")
    )


def _mark_core_members(
    members: DataFrame, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    """Add ``centre``, the hot bucket's most typical member, and ``in_core``, which flags members close to it.

    Core members need no pairwise comparison. By the triangle inequality, sets within half the Jaccard distance
    threshold of the centre are all linked with each other. If links are not counted, a link to the centre is enough.
    """
    centres = members.groupBy("crowd").agg(
        min_by("node", struct("n_unique", "first")).alias("centre")
    )
    centres = centres.join(
        members.select("node", "shingles").toDF("centre", "centre_shingles"), "centre"
    )
    core_similarity = (
        replace(similarity, threshold=(1 + similarity.threshold) / 2)
        if count_links
        else similarity
    )
    in_core = _meets_threshold(core_similarity, col("shingles"), col("centre_shingles"))
    return (
        salted_join(members, centres, "crowd", "node")
        .withColumn("in_core", in_core)
        .drop("centre_shingles")
    )


def _find_hot_bucket_links(
    members: DataFrame,
    similarity: ShingleSimilarity,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Find links within hot buckets, pairing each non-core block with every block in its bucket, one tile per pair."""
    members = scratch.store(_mark_core_members(members, similarity, count_links))
    in_core = col("in_core")
    block_fraction = greatest(
        lit(1 / BLOCK_SETS), least(col("n_shingles") / BLOCK_SHINGLES, lit(1.0))
    )
    bucket_stats = members.groupBy("crowd").agg(
        ceil(F.sum(when(in_core, 0).otherwise(block_fraction))).alias("outer_blocks"),
        ceil(F.sum(when(in_core, block_fraction).otherwise(0))).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    members = salted_join(members, scratch.store(bucket_stats), "crowd", "node")
    core_links = members.where(in_core).select(
        "node",
        col("centre").alias("other"),
        (col("core_copies") - col("copies")).alias("n_links"),
    )

    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    set_hash = xxhash64("digest")
    tiles = members.where(n_outer > 0).select(
        *["crowd", "node", "copies", "n_shingles", "shingles", *similarity.prefixes],
        when(in_core, n_outer + pmod(set_hash, n_core))
        .otherwise(pmod(set_hash, n_outer))
        .alias("block"),
        explode(
            sequence(lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1)
        ).alias("partner"),
    )
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        _, low, high = key
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in (low, high)
        )
        return similarity.tile_links(left, right, same=low == high)

    return core_links.unionByName(
        tiles.groupBy("crowd", "low", "high").applyInArrow(compare_blocks, LINK_SCHEMA)
    )
