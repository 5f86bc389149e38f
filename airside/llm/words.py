"""Vectorized word splitting and hashing for text columns, without creating a Python object per word.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airside.llm.ragged import lengths_to_bounds, from_bytes, concat_ranges

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next item in that sequence."""
    return mix64(hashes) + next_hashes


@dataclass(frozen=True)
class Words:
    """Start and end byte offsets of the words in a batch of texts. ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        data, text_bounds = from_bytes(texts)
        in_word = (data != 32) & (data - 9 > 4)
        # For each byte boundary, whether a word continues across it.
        word_continues = np.zeros(len(data) + 1, bool)
        word_continues[1:-1] = in_word[:-1] & in_word[1:]
        word_continues[text_bounds] = False
        starts = np.flatnonzero(in_word & ~word_continues[:-1])
        ends = np.flatnonzero(in_word & ~word_continues[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = concat_ranges(self.starts, n_chunks, step=8)
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_offsets).view(
            np.uint64
        )
        chunks = uint64_windows[chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.zeros(len(chunk_offsets) + 1, np.uint64)
        np.cumsum(mix64(chunks + remaining_bytes * _GOLDEN), out=prefix_sums[1:])
        return np.diff(prefix_sums[lengths_to_bounds(n_chunks)])
