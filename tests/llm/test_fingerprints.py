"""Test closed syncmer fingerprints against a reference implementation."""

import re

import pytest
import xxhash
from pyspark.sql.functions import left, lit

from airside.llm.fingerprints import (
    CHARACTER_PATTERN,
    Syncmers,
    compare_revisions,
    find_copied_passages,
    with_fingerprints,
)
from airside.llm.ring import Ring
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows


def rank(tokens: list[str]) -> int:
    """Reproduce Spark's ``xxhash64`` over multiple strings."""
    digest = 42
    for token in tokens:
        digest = xxhash.xxh64_intdigest(token.encode(), digest)
    return (digest + 2**63) % 2**64 - 2**63


def closed_syncmer_positions(tokens: list[str], k: int, s: int) -> list[int]:
    smer_hashes = [rank(tokens[pos : pos + s]) for pos in range(len(tokens) - s + 1)]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(tokens) - k + 1))
    return [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def collect_anchors(spark, texts, syncmers=Syncmers()) -> list[list]:
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "anchors"), syncmers
    )
    return [
        anchors
        for _, anchors in collect_sorted_rows(fingerprints_df, "doc_id", "anchors")
    ]


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (Syncmers(), str.split),
        (Syncmers(3, 1), str.split),
        (Syncmers(12, 5, CHARACTER_PATTERN), list),
    ],
)
def test_anchors_are_closed_syncmers_with_consistent_hashes(spark, syncmers, split):
    texts = [
        random_text(1, 400),
        random_text(2, 300, vocabulary=2),
        "größer 🫠\n" * 20,
        random_text(3, 20_000),
    ]

    anchors_by_doc = collect_anchors(spark, texts, syncmers)

    kmer_hashes = set()
    for tokens, anchors in zip(map(split, texts), anchors_by_doc):
        positions = [anchor.position for anchor in anchors]
        assert positions == closed_syncmer_positions(tokens, syncmers.k, syncmers.s)
        assert (
            max(next_pos - pos for pos, next_pos in zip(positions, positions[1:]))
            <= syncmers.k - syncmers.s
        )
        kmer_hashes |= {
            (tuple(tokens[pos : pos + syncmers.k]), digest) for pos, digest in anchors
        }
    assert (
        len(kmer_hashes)
        == len({kmer for kmer, _ in kmer_hashes})
        == len({digest for _, digest in kmer_hashes})
    )


def test_every_text_has_an_anchor(spark):
    null, empty, blank, one_word, uppercase, two_words, padded, *others = (
        collect_anchors(spark, [*EDGE_CASE_TEXTS, "東京都は日本の首都であり人口が多い"])
    )

    assert null == empty == blank != one_word != uppercase and two_words == padded
    assert all(others) and len(others[-1]) > 1


def test_copied_passage_is_attributed_to_first_document_containing_it(spark):
    passage = random_text(1, 60)
    texts = [
        f"{random_text(2, 10)} {passage}",
        f"{random_text(3, 25)} {passage} {random_text(4, 30)}",
        passage,
        random_text(5, 80),
        None,
        "",
    ]

    matches = collect_sorted_rows(
        find_copied_passages(documents(spark, texts * 2, [*range(6)] * 2))
    )

    assert [
        (doc_id, origin_id, origin_start - start)
        for doc_id, start, _, _, origin_id, origin_start in matches
    ] == [(1, 0, -15), (2, 0, 10)]
    assert 25 <= matches[0][1] < 29 and 81 < matches[0][2] <= 85


@pytest.mark.parametrize(
    "ids", [[], [4], [None, 2**62, 2**62 + 1, -7, 5, 5, 5, *range(100, 400, 3)]]
)
def test_ring_pairs_each_document_with_next_smaller_id_and_wraps_around(spark, ids):
    rows = sorted(
        [(doc_id, f"text {i:03}") for i, doc_id in enumerate(ids)],
        key=lambda row: -(row[0] or -99),
    )
    df = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])

    ring = Ring.of(with_conflicting_columns(df, "_slice")).with_next(
        "text", "following"
    )

    assert collect_sorted_rows(ring.rows(), "text", "following") == sorted(
        (a[1], b[1]) for a, b in zip(rows, rows[1:] + rows[:1])
    )


def test_compare_revisions_uses_one_shuffle_and_no_python_udfs(spark):
    ring = Ring.of(
        documents(
            spark, [random_text(1, 600), random_text(1, 600), random_text(2, 600), None]
        )
    )

    comparison_df = compare_revisions(
        ring.with_column("edited_text", left("text", lit(2100)))
    )

    plan = physical_plan(comparison_df)
    _, edited_similarity, next_similarity = zip(
        *collect_sorted_rows(comparison_df, "doc_id", "near_edited", "near_next")
    )
    assert edited_similarity == pytest.approx(
        [0.5, 0.5, 0.5, 1], abs=0.06
    ) and next_similarity == (0, 1, 0, 0)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
