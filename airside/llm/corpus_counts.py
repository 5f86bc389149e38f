"""Compute corpus-wide frequencies for each document's items, such as words or shingles.

Equivalent to a grouped count joined back to the items, without creating a Spark row per item. Documents are
hash-partitioned into *blocks* of a few megabytes, and item hashes into a similar number of *buckets*. Each block
sends partial counts to the buckets, which aggregate them and return the totals. An item needs at most one entry
per block, regardless of its frequency.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from airside.llm.ragged import Distinct, from_bytes, row_sums, run_start_mask, to_bytes
from airside.session import shuffle_partitions

BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class HashedItems:
    """Hashed items of a block's documents. Items where ``counted`` is false are looked up but not counted."""

    hashes: np.ndarray
    bounds: np.ndarray
    counted: np.ndarray | bool = True

    @cached_property
    def distinct(self) -> Distinct:
        return Distinct.of(self.hashes)


@dataclass(frozen=True)
class _CounterLayout:
    """Maps an item to a counter id using the leading bits of its hash: bucket bits followed by key bits."""

    bucket_bits: int
    key_bits: int

    @property
    def key_bytes(self) -> int:
        return math.ceil(self.key_bits / 8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.bucket_bits - self.key_bits)

    def requests(self, block_id: int, items: HashedItems) -> pa.Table:
        """Return a block's partial counts as one row per bucket, with keys in ascending order."""
        flagged_ids = np.sort(self.of(items.hashes) << 1 | items.counted)
        starts = np.flatnonzero(run_start_mask(flagged_ids >> 1))
        ids = flagged_ids[starts] >> 1
        counts = row_sums(
            flagged_ids & 1, np.append(starts, len(flagged_ids)), np.uint32
        )
        buckets = (ids >> self.key_bits).astype(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        keys = ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.key_bytes]
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]],
                "block": np.full(len(bounds) - 1, block_id),
                "keys": to_bytes(keys, bounds),
                "counts": to_bytes(counts, bounds),
            }
        )

    def replies(self, requests: pa.Table) -> pa.Table:
        """Aggregate one bucket's partial counts and return the totals for each request, preserving key order."""
        packed_keys, bounds = from_bytes(requests["keys"])
        keys = np.zeros((len(packed_keys) // self.key_bytes, 8), np.uint8)
        keys[:, : self.key_bytes] = packed_keys.reshape(-1, self.key_bytes)
        key_indices = (
            pa.array(keys.view("<u8").ravel()).dictionary_encode().indices.to_numpy()
        )
        totals = np.bincount(
            key_indices, from_bytes(requests["counts"], np.uint32)[0]
        ).astype(np.int64)
        packed_totals = to_bytes(totals[key_indices], bounds // self.key_bytes)
        return requests.select(["bucket", "block"]).append_column(
            "totals", packed_totals
        )

    def totals(self, items: HashedItems, replies: pa.Table) -> np.ndarray:
        """Look up the corpus count of each item in a block from the per-bucket replies."""
        totals, _ = from_bytes(replies.sort_by("bucket")["totals"], np.int64)
        return totals.take(
            run_start_mask(self.of(items.distinct.hashes)).cumsum() - 1
        ).take(items.distinct.entry)


def map_with_counts(
    documents: DataFrame,
    extract_items: Callable[[pa.Table], HashedItems],
    transform: Callable[[pa.Table, HashedItems, np.ndarray], pa.Table],
    schema: str,
    key_bits: int = 63,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``transform(block, items, totals)`` to each block, where ``totals`` holds each item's corpus count.

    ``documents`` must have ``doc_id`` and ``text`` columns. Items are identified by 63 bits of their hash. Lowering
    ``key_bits`` per bucket reduces shuffle size but causes hash collisions, making the totals upper bounds.
    """
    n_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        min(shuffle_partitions(documents.sparkSession), n_bytes >> 16),
        1,
    )
    bucket_bits = (n_blocks - 1).bit_length()
    layout = _CounterLayout(bucket_bits, min(key_bits, 63 - bucket_bits))

    def count_block(key: tuple, block: pa.Table) -> pa.Table:
        return layout.requests(key[0].as_py(), extract_items(block))

    def merge_counts(requests: pa.Table) -> pa.Table:
        return layout.replies(requests)

    def transform_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        items = extract_items(block)
        return transform(block, items, layout.totals(items, replies))

    # The counting pass and the cogroup reuse the same shuffle output.
    blocks = documents.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        count_block, "bucket long, block long, keys binary, counts binary"
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "bucket long, block long, totals binary"
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(transform_block, schema)
