"""Test embedding deduplication against exact all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from airside.llm import embedding_dedup
from airside.llm.embedding_dedup import group_by_cosine_similarity
from airside.llm.product_quantiser import Quantiser, l2_normalise
from airside.sources.tables import create_small_df
from tests.llm.corpora import connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to exactly the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalise(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.normal(size=(3000, 48)))
    vectors = np.vstack(
        [
            base_vectors,
            7 * rotate_to_cosine(base_vectors, np.tile([0.9001, 0.8999], 1500), rng),
        ]
    )

    groups_df = group_by_cosine_similarity(
        create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        sample_size=2000,
    )

    actual = np.array(collect_sorted_rows(groups_df, "vec_id", "n_links"))[:, 1]
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert 0.95 <= actual.sum() / expected.sum() < 1


def test_counts_each_link_once_in_cluster_spanning_inverted_lists_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 24)
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(
        np.tile(np.eye(6)[0], (200, 1)), rng.uniform(0.93, 1, 200), rng
    )
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:40], rng.normal(size=(260, 6))])
    )
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = connected_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    monkeypatch.setattr(
        Quantiser,
        "_sufficient_probes",
        lambda quantiser, *args: len(quantiser.centres) - 4,
    )

    groups_df = group_by_cosine_similarity(
        create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )

    assert collect_sorted_rows(groups_df) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-301]),
        (21, [1e-300, 1e-301]),
        (None, [2.0, 0.1]),
        (22, [-1.0, 0.0]),
    ]
    mixed_dim_rows = [(30, [1.0, 0.0, 0.0]), (31, [3.0, 0.1, 0.0]), (32, [1.0])]
    df = with_conflicting_columns(
        create_small_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, *mixed_dim_rows],
            VECTORS_SCHEMA,
        ),
        "n_links",
    )

    assert collect_sorted_rows(
        group_by_cosine_similarity(df), "vec_id", "n_links", "component_id"
    ) == [
        (None, 3, 20),
        *[(i, 0, i) for i in range(len(invalid_vectors))],
        *[
            (20, 3, 20),
            (21, 3, 20),
            (21, 3, 20),
            (22, 0, 22),
            (30, 1, 30),
            (31, 1, 30),
            (32, 0, 32),
        ],
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        group_by_cosine_similarity(create_small_df(spark, [], VECTORS_SCHEMA)).count()
        == 0
    )


def test_lookup_table_distances_are_within_quantisation_error():
    vectors = l2_normalise(np.random.default_rng(3).normal(size=(2000, 18)))
    quantiser = Quantiser.fit(vectors[:1000], n_lists=10, cosine=0.9, recall=0.98)
    probes, codes, errors = quantiser.encode(vectors)
    member_mask = probes[:, 0] == 3

    estimates = quantiser.distances(3, codes[member_mask], vectors[:50])

    exact = np.linalg.norm(vectors[member_mask][:, None] - vectors[:50], axis=2)
    assert (np.abs(estimates - exact) <= errors[member_mask, None] + 1e-4).all()
    assert errors.mean() == pytest.approx(0.25, abs=0.1) and 1 < quantiser.n_probes < 10
