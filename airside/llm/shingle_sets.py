"""Task-level operations on word shingle sets: shingling, prefix filtering and block-wise Jaccard comparison."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from airside.llm.components import condense_links
from airside.llm.corpus_counts import HashedItems
from airside.llm.ragged import (
    lengths_to_bounds,
    from_lists,
    iter_slices,
    concat_ranges,
    row_indices,
    row_sums,
    run_start_mask,
    to_lists,
)
from airside.llm.words import Words, extend_hashes, mix64

_SHINGLES_PER_PRODUCT = 2048


def intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray, same: bool
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Sets are encoded as indicator matrices over the values that can intersect, and the matrices are multiplied.
    For a self-comparison (``same``), the diagonal is not meaningful and must be ignored.
    """
    sides = [from_lists(left), from_lists(right)]
    encoded = pa.array(
        np.concatenate([values for values, _ in sides])
    ).dictionary_encode()
    codes_by_side = np.split(encoded.indices.to_numpy(), [len(sides[0][0])])
    left_counts, right_counts = (
        np.bincount(codes, minlength=len(encoded.dictionary)) for codes in codes_by_side
    )
    is_shared = left_counts > 1 if same else (left_counts > 0) & (right_counts > 0)
    column_by_code = np.cumsum(is_shared) - 1
    n_columns = int(is_shared.sum())

    def get_nonzero_indices(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.sort(
            (column_by_code[codes] * (len(bounds) - 1) + row_indices(bounds))[
                is_shared[codes]
            ]
        )

    def to_dense(indices: np.ndarray, n_sets: int, start: int, stop: int) -> np.ndarray:
        matrix = np.zeros((stop - start, n_sets), np.float32)
        first, last = np.searchsorted(indices, [start * n_sets, stop * n_sets])
        matrix.ravel()[indices[first:last] - start * n_sets] = 1
        return matrix

    left_indices, right_indices = (
        get_nonzero_indices(codes, bounds)
        for codes, (_, bounds) in zip(codes_by_side, sides)
    )
    sizes = np.zeros((len(left), len(right)))
    for start, stop in pairwise(
        [*range(0, n_columns, _SHINGLES_PER_PRODUCT), n_columns]
    ):
        sizes += to_dense(left_indices, len(left), start, stop).T @ to_dense(
            right_indices, len(right), start, stop
        )
    return sizes.astype(np.int64)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose lowercase ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction
    n_orders: int

    @property
    def prefixes(self) -> list[str]:
        """The names of the prefix columns, one per global ordering."""
        return [f"prefix_{order}" for order in range(self.n_orders)]

    @property
    def profile_schema(self) -> str:
        array_fields = ", ".join(
            f"{name} array<long>" for name in ["shingles", *self.prefixes]
        )
        return f"doc_id long, text_hash long, n_shingles long, n_unique long, digest binary, {array_fields}"

    def reaches(
        self, numerator: Column | np.ndarray, denominator: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether ``numerator / denominator`` meets the threshold, using exact integer arithmetic."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def sets(self, documents: pa.Table) -> HashedItems:
        """Return the distinct shingles of each text, sorted by hash.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        hashes, sizes = zip(*map(self._sets_of, iter_slices(documents["text"].chunks)))
        return HashedItems(
            np.concatenate(hashes), lengths_to_bounds(np.concatenate(sizes))
        )

    def _sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - self.width + 1, n_words > 0)
        shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
        text_lengths = np.repeat(n_words, n_shingles)
        shingles = word_hashes[shingle_starts]
        for offset in range(1, self.width):
            extended = extend_hashes(
                shingles, word_hashes.take(shingle_starts + offset, mode="clip")
            )
            shingles = np.where(offset < text_lengths, extended, shingles)
        bounds = lengths_to_bounds(n_shingles)
        for start, stop in pairwise(bounds):
            shingles[start:stop].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[bounds[:-1][n_shingles > 0]] = True
        return shingles[distinct_mask], row_sums(distinct_mask, bounds, np.int64)

    def profiles(
        self, documents: pa.Table, sets: HashedItems, frequencies: np.ndarray
    ) -> pa.Table:
        """Build one profile per set, populating the digest, shingles and prefixes only for match candidates.

        Two similar sets share one of their first ``n - ceil(threshold * n) + 1`` shingles in any global ordering.
        Shingles that occur once sort first in every ordering here, so a set with that many of them cannot match.
        """
        sizes = np.diff(sets.bounds)
        n_unique = row_sums(frequencies == 1, sets.bounds, np.int64)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        prefix_sizes = np.minimum(sizes - min_overlap + 1, sizes)
        digests = [None] * len(sizes)
        array_columns = {
            name: [sets.hashes[:0]] * len(sizes)
            for name in ["shingles", *self.prefixes]
        }
        for row in np.flatnonzero(n_unique < prefix_sizes):
            row_slice = slice(sets.bounds[row], sets.bounds[row + 1])
            shingles = array_columns["shingles"][row] = sets.hashes[row_slice]
            digests[row] = xxhash.xxh3_128_digest(shingles)
            for order, name in enumerate(self.prefixes):
                sorted_shingles = sort_by_global_order(
                    shingles, frequencies[row_slice], order
                )
                array_columns[name][row] = sorted_shingles[
                    n_unique[row] : prefix_sizes[row]
                ]
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "text_hash": documents["text_hash"],
                "n_shingles": sizes,
                "n_unique": n_unique,
                "digest": pa.array(digests, pa.binary()),
                **{
                    name: to_lists(rows, np.int64)
                    for name, rows in array_columns.items()
                },
            }
        )

    def tile_links(self, left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        """Find links between two blocks of nodes, or within one: apply size and prefix filters, then verify."""

        def combine_sizes(op: np.ufunc) -> np.ndarray:
            return op.outer(
                left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
            )

        candidates = self.reaches(combine_sizes(np.minimum), combine_sizes(np.maximum))
        candidates = np.triu(candidates, 1) if same else candidates
        for name in self.prefixes:
            candidates &= intersection_sizes(left[name], right[name], same) > 0
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            if same:
                rows = columns = rows | columns
            left, right, candidates = (
                left.filter(rows),
                right.filter(columns),
                candidates[np.ix_(rows, columns)],
            )
        overlap = intersection_sizes(left["shingles"], right["shingles"], same)
        return condense_links(
            left,
            right,
            candidates & self.reaches(overlap, combine_sizes(np.add) - overlap),
        )


def sort_by_global_order(
    shingles: np.ndarray, frequencies: np.ndarray, order: int
) -> np.ndarray:
    """Sort a set's shingles by one of the global orderings shared by all sets.

    Ordering 0 sorts by frequency. Later orderings use increasingly coarse frequency buckets and break ties with
    a differently seeded hash, so a false positive from one prefix filter rarely passes the next.
    """
    frequency_buckets = (
        np.ceil(np.log2(frequencies) / (2 * order)) if order else frequencies
    )
    return shingles[np.lexsort([mix64(shingles + order), frequency_buckets])]
