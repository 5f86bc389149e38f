"""Test token ids, byte spans and decoding against the SentencePiece library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from sentencepiece import SentencePieceNormalizer

from airside.llm import queries
from airside.llm.pieces import PieceModel, encode_documents
from airside.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import physical_plan, read_rows, collect_sorted_rows

# Characters that Unicode normalisation replaces, expands, composes or removes, plus plain letters and spaces.
FRAGMENTS = ["the", "  ", *"ae \n\0\x07\u0301\u0323\u3000ﬁ㍿ｶﾞ¨Ａ▁🫠"]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + payload
    )


@pytest.fixture(
    scope="module",
    params=[
        "as given",
        "mapped",
        "mapped, squeezed",
        "verbatim piece",
        "space follows",
    ],
)
def variant(request, pieces):
    """Return an encode function and a reference processor for the model with normaliser overrides appended."""
    nfkc_spec = encode_protobuf_field(
        3,
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"\x18\x01\x28\x01",
    )
    model = PieceModel.parse(
        pieces.serialised
        + {
            "as given": b"",
            "mapped": nfkc_spec + encode_protobuf_field(3, b"\x20\x00"),
            "mapped, squeezed": nfkc_spec + encode_protobuf_field(3, b"\x20\x01"),
            "verbatim piece": nfkc_spec
            + encode_protobuf_field(
                1, encode_protobuf_field(1, "ﬁＡ".encode()) + b"\x18\x04"
            ),
            "space follows": encode_protobuf_field(2, b"\xc0\x01\x01")
            + encode_protobuf_field(3, b"\x20\x01"),
        }[request.param]
    )
    segmenter = model.processor(normalising=False)
    return (
        lambda text: model.encode_texts(segmenter, pa.array([text]))[0].as_py(),
        model.processor(),
    )


@settings(deadline=None, max_examples=400, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_ids_and_byte_spans_match_sentencepiece(variant, text):
    encode, processor = variant

    encoded = encode(text)

    expected = processor.encode_as_offset_mapping(text.encode())
    assert encoded["ids"] == expected["ids"]
    assert list(zip(encoded["starts"], encoded["ends"])) == expected["offsets"]


def test_spans_cover_edge_case_texts_and_decoding_round_trips(spark, pieces):
    processor = pieces.processor()
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "ids", "Ends"),
        pieces,
    )

    rows = encoded_df.withColumn("decoded", pieces.decode(col("ids"))).collect()

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.ids == processor.encode(
            text_bytes
        ) and row.decoded == text_bytes.decode().replace("▁", " ")
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends))
            == text_bytes
        )


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, pieces):
    ids_df = create_small_df(
        spark, [(0, None), (1, []), (2, [None, 10**6])], "n int, ids array<int>"
    )
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )

    assert collect_sorted_rows(ids_df.select("n", pieces.decode(col("ids")))) == [
        (0, ""),
        (1, ""),
        (2, " ⁇  ⁇ "),
    ]
    assert encode_documents(invalid_utf8_df, pieces).select(
        "ids"
    ).first().ids == pieces.processor().encode("a\ufffd")
    assert encode_documents(documents(spark, []), pieces).collect() == []


def test_round_trip_query_encodes_once_and_matches_sentencepiece(
    spark, pieces, tiny_data
):
    def compute_lengths_and_digests(text: str) -> tuple:
        ids = processor.encode(text)
        payloads = ",".join(map(str, ids)), processor.decode(ids)
        return (
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
            len(text.encode()),
        )

    processor = pieces.processor()
    result_df = queries.piece_round_trip(spark, tiny_data)

    assert physical_plan(result_df).count("encode_pieces") == 1
    expected = [
        (row["doc_id"], *compute_lengths_and_digests(row["text"]))
        for row in read_rows(tiny_data, "documents")
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
