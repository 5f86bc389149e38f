"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

This module handles normalisation and offset alignment. The library runs with its normaliser disabled and only
segments the normalised text, so the token ids exactly match those it would produce for the raw text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from airside.llm.normaliser import CharacterMap, Normaliser
from airside.llm.ragged import lengths_to_bounds, iter_slices, to_lists

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED, _BYTE = 1, 3, 4, 6
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADD_SPACE, _SQUEEZE_SPACES = 2, 3, 4
# Appending this to a model disables its normaliser: no character map, dummy prefix or whitespace collapsing.
_DISABLED_NORMALISER_FIELDS = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADD_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_NO_NORMALISER = (
    bytes([_NORMALISER << 3 | 2, len(_DISABLED_NORMALISER_FIELDS)])
    + _DISABLED_NORMALISER_FIELDS
)


def _encoded_fields(round_trip: bool = False) -> dict[str, str]:
    return dict.fromkeys(["ids", "starts", "ends"], "array<int>") | (
        {"decoded": "string"} if round_trip else {}
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A SentencePiece model. It is serialised with the tasks, so executors do not need the model file.

    ``widths`` and ``continues`` are indexed by token id. They hold the number of characters a piece covers and
    whether it is a UTF-8 continuation byte.
    """

    serialised: bytes
    normaliser: Normaliser
    widths: np.ndarray
    continues: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        pieces = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, message in _parse_protobuf_fields(serialised):
            if field_number == _PIECES:
                piece = dict(_parse_protobuf_fields(message))
                pieces.append((piece[_PIECE_TEXT], piece.get(_PIECE_TYPE)))
            elif field_number in specs:
                specs[field_number].update(_parse_protobuf_fields(message))
        compiled_charmap = specs[_NORMALISER].get(_CHARACTER_MAP)
        normaliser = Normaliser(
            character_map=(
                CharacterMap.parse(compiled_charmap) if compiled_charmap else None
            ),
            verbatim=tuple(text for text, kind in pieces if kind == _USER_DEFINED),
            squeeze_spaces=bool(specs[_NORMALISER].get(_SQUEEZE_SPACES, True)),
            add_space=bool(specs[_NORMALISER].get(_ADD_SPACE, True)),
            space_follows=bool(specs[_TRAINER].get(_WHITESPACE_AS_SUFFIX)),
        )
        widths = np.array(
            [1 if kind == _BYTE else len(text.decode()) for text, kind in pieces],
            np.int16,
        )
        is_continuation = np.array(
            [
                kind == _BYTE and int(text[1:-1], 16) & 0xC0 == 0x80
                for text, kind in pieces
            ]
        )
        return cls(serialised, normaliser, widths, is_continuation)

    def processor(self, normalising: bool = True) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(
            model_proto=self.serialised + (b"" if normalising else _NO_NORMALISER)
        )

    def encode_texts(
        self, segmenter: SentencePieceProcessor, texts: pa.Array
    ) -> pa.StructArray:
        """Return ``ids``, ``starts`` and ``ends`` for each text. ``segmenter`` must have normalisation disabled."""
        normalised_texts, alignments = zip(
            *(self.normaliser(text or "") for text in texts.to_pylist())
        )
        batch_ids = segmenter.encode_as_numpy(list(normalised_texts), num_threads=1)
        batch_offsets, unk_id = [], segmenter.unk_id()
        for ids, normalised_text, alignment in zip(
            batch_ids, normalised_texts, alignments
        ):
            if unk_id in ids:
                widths = [
                    len(piece) for piece in segmenter.encode_as_pieces(normalised_text)
                ]
            else:
                widths = self.widths.take(ids)
                widths[:-1] *= ~self.continues.take(ids[1:])
            batch_offsets.append(alignment.take(lengths_to_bounds(widths)))
        columns = (
            batch_ids,
            [offsets[:-1] for offsets in batch_offsets],
            [offsets[1:] for offsets in batch_offsets],
        )
        return pa.StructArray.from_arrays(
            [to_lists(rows, np.int32) for rows in columns], _encoded_fields()
        )

    def decode_lists(
        self, processor: SentencePieceProcessor, id_lists: pa.ListArray
    ) -> pa.Array:
        """Decode each list of token ids to text."""

        def decode_ids(ids: np.ndarray) -> str:
            in_vocab = (ids >= 0) & (ids < len(self.widths))
            return processor.decode(
                np.where(in_vocab, ids, processor.unk_id()).astype(np.int32)
            )

        texts = [
            decode_ids(ids.values.fill_null(-1).to_numpy()) if ids.values else ""
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    def encode(self, text: Column, round_trip: bool = False) -> Column:
        """Encode text as a struct of token ``ids`` and their UTF-8 byte offsets, ``starts`` and ``ends``.

        Spans are contiguous. The space added by the model has zero width, and a character split into byte pieces
        is attributed to the last piece. No BOS or EOS id is added. Null and empty texts produce no tokens, and
        invalid UTF-8 bytes are replaced with U+FFFD before encoding.

        With ``round_trip``, the struct also holds the ``decoded`` text, avoiding a second transfer to Python.
        """

        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = self.processor(normalising=False)
            decoder = self.processor()
            for texts in iter_slices(batches):
                fields = self.encode_texts(segmenter, texts).flatten()
                decoded = [self.decode_lists(decoder, fields[0])] if round_trip else []
                yield pa.StructArray.from_arrays(
                    fields + decoded, _encoded_fields(round_trip)
                )

        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in _encoded_fields(round_trip).items()
        )
        return arrow_udf(encode_pieces, schema)(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text.

        A null array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece.
        """

        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = self.processor()
            return (self.decode_lists(processor, id_lists) for id_lists in batches)

        return arrow_udf(decode_pieces, "string")(ids)


def encode_documents(
    documents: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Encode ``text`` and add or replace a column for each field returned by :meth:`PieceModel.encode`.

    Each row is encoded independently and in full, with no shuffle.
    """
    encoded_df = documents.withColumn("ids", model.encode(col("text"), round_trip))
    return encoded_df.withColumns(
        {name: col("ids")[name] for name in _encoded_fields(round_trip)}
    )
