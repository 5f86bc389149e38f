"""Subword tokenization of texts that are split into words, each prefixed with a space."""

import numpy as np

from airside.llm.pieces import PieceModel
from airside.llm.ragged import Distinct, lengths_to_bounds, concat_ranges
from airside.llm.words import Words

_WORDS_PER_CALL = 256
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()


def token_id_dtype(model: PieceModel) -> np.dtype:
    """Return the smallest dtype that can hold every token id of the model."""
    return np.min_scalar_type(len(model.widths))


class WordEncoder:
    """Encodes batches of text, calling the tokenizer only for words that are not cached.

    The cache stops growing at ``max_cached_ids`` token ids, by which point it holds the frequent words. Other words
    are then tokenized once per batch. The cache is only an optimization, so losing it does not affect results.
    """

    def __init__(self, model: PieceModel, max_cached_ids: int = 1 << 23) -> None:
        self._pieces, self._memory = model, max_cached_ids
        self._ids = np.empty(0, token_id_dtype(model))
        # Sorted hashes of the cached words, with the offset and length of each word's token ids.
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, int)
        self._lengths = np.empty(0, int)

    def encode(self, words: Words, distinct: Distinct) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text bounds of a batch, given its distinct word hashes."""
        positions = np.searchsorted(self._hashes, distinct.hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = (
            self._hashes.take(positions[is_cached]) == distinct.hashes[is_cached]
        )
        misses = np.flatnonzero(~is_cached)
        new_ids, new_bounds = self._tokenise(words, distinct.first.take(misses))

        hashes = np.insert(self._hashes, positions[misses], distinct.hashes[misses])
        starts = np.insert(
            self._starts, positions[misses], len(self._ids) + new_bounds[:-1]
        )
        lengths = np.insert(self._lengths, positions[misses], np.diff(new_bounds))
        ids = np.concatenate([self._ids, new_ids])
        if len(ids) <= self._memory:
            self._hashes, self._starts, self._lengths, self._ids = (
                hashes,
                starts,
                lengths,
                ids,
            )

        positions += lengths_to_bounds(~is_cached)[:-1]
        starts, lengths = (
            values.take(positions).take(distinct.entry) for values in (starts, lengths)
        )
        return (
            ids.take(concat_ranges(starts, lengths)),
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _tokenise(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word bounds of the selected words.

        Many words are batched into each tokenizer call, and their boundaries are recovered from character offsets.
        """
        model = self._pieces
        lengths = words.ends[word_indices] - words.starts[word_indices] + 1
        byte_offsets = lengths_to_bounds(lengths)
        buffer = words.data[concat_ranges(words.starts[word_indices] - 1, lengths)]
        buffer[byte_offsets[:-1]] = ord(" ")
        # Split after a word whose last bytes match the tokenizer's space marker, or it could merge with the next word.
        boundaries = byte_offsets[1:-1]
        split_mask = (buffer[boundaries - 2] == _SPACE_MARK[-2]) & (
            buffer[boundaries - 1] == _SPACE_MARK[-1]
        )
        split_mask[::_WORDS_PER_CALL] = True
        chunks = [chunk.tobytes() for chunk in np.split(buffer, boundaries[split_mask])]
        ids = np.concatenate(
            model.processor(normalising=False).encode_as_numpy(chunks, num_threads=1)
        )
        char_offsets = lengths_to_bounds((model.widths * ~model.continues).take(ids))[
            :-1
        ] - model.continues.take(ids)
        return ids.astype(token_id_dtype(model)), np.searchsorted(
            char_offsets, lengths_to_bounds(buffer & 0xC0 != 0x80)[byte_offsets]
        )
