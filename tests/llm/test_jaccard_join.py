"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from airside.llm import jaccard_join, queries
from airside.llm.jaccard_join import drop_near_duplicates, group_by_jaccard_similarity
from airside.llm.shingle_sets import sort_by_global_order
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    random_text,
    with_conflicting_columns,
    with_edits,
    split_words,
)
from tests.support import read_rows, collect_sorted_rows


def brute_force_jaccard_groups(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple]:
    word_lists = [split_words(text) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], degree[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def tangled() -> list[str | None]:
    """Build a corpus with dense, borderline and small clusters, a transitive chain, a shared prefix and edge cases."""
    near_duplicates = [
        with_edits(random_text(1, 400), seed % 4, seed) for seed in range(60)
    ]
    borderline = [with_edits(random_text(2, 150), seed % 7, seed) for seed in range(90)]
    small_clusters = [
        with_edits(random_text(10 + seed // 3, 60), seed % 3, seed)
        for seed in range(60)
    ]
    chain = [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    shared_prefix = [
        random_text(4, 100) + " " + random_text(100 + seed, seed) for seed in range(40)
    ]
    small_vocab = [
        random_text(200 + seed, 20 + seed, vocabulary=2) for seed in range(40)
    ]
    return [
        *borderline[::-1],
        *near_duplicates,
        *small_clusters,
        *chain,
        *shared_prefix,
        *small_vocab,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)


@pytest.mark.parametrize(("width", "percent", "n_orders"), [(4, 85, 3), (1, 60, 1)])
def test_components_and_link_counts_are_exact(
    spark, small_blocks, tangled, width, percent, n_orders
):
    groups_df = group_by_jaccard_similarity(
        with_conflicting_columns(documents(spark, tangled)),
        width,
        percent / 100,
        n_orders,
    )

    assert collect_sorted_rows(groups_df) == brute_force_jaccard_groups(
        tangled, width, percent
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, small_blocks, tangled
):
    df = with_conflicting_columns(documents(spark, tangled), "kept", "id_hash")

    deduplicated_df = drop_near_duplicates(df.union(df))

    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df) == [
        row
        for row, expected in zip(
            collect_sorted_rows(df), brute_force_jaccard_groups(tangled, 5, 80)
        )
        if expected[-1]
    ]


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    words = random_text(5, 23).split()
    full_text = " ".join(words)
    truncated_text = " ".join(words[:20])
    texts = [
        full_text,
        truncated_text,
        full_text.replace("a", "A") + " b",
        "x",
        "x",
        "y",
        "y",
        "z",
    ]

    groups_df = group_by_jaccard_similarity(
        documents(spark, texts, [9, -(2**62), 4, 7, 7, None, 8, None]),
        width=4,
        threshold=0.85,
    )

    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "n_links") == [
        *[(None, None, 0), (None, 8, 1), (-(2**62), -(2**62), 1), (4, -(2**62), 1)],
        *[(7, 7, 1), (7, 7, 1), (8, 8, 1), (9, -(2**62), 2)],
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_by_jaccard_similarity(documents(spark, [])).count() == 0


def test_global_orderings_differ_but_all_sort_unique_shingles_first():
    shingles = np.arange(40, dtype=np.uint64)
    frequencies = np.array([1, 3] * 20)

    orderings = [
        sort_by_global_order(shingles, frequencies, order_index).tolist()
        for order_index in range(3)
    ]

    assert all(set(ordering[:20]) == set(range(0, 40, 2)) for ordering in orderings)
    assert len({tuple(ordering[20:]) for ordering in orderings}) == 3


def test_shingle_duplicates_query_matches_brute_force(spark, tiny_data):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(tiny_data, "documents"), key=lambda row: row["doc_id"]
        )
    ]

    assert collect_sorted_rows(
        queries.shingle_duplicates(spark, tiny_data)
    ) == brute_force_jaccard_groups(texts, 4, 85)
