"""Tests for training the quality classifier and scoring held-out texts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airside.llm import quality, queries
from airside.llm.quality import Ftrl, QualityModel, hash_ngrams
from airside.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def phrases(spark):
    """Return documents and labels for two classes that differ only in the order of two words."""
    texts = [
        f"{random_text(i, 6)} {'red fox' if i % 2 else 'fox red'} {random_text(-i, 6)}"
        for i in range(900)
    ]
    return documents(spark, texts), create_small_df(
        spark, [(i, i % 2) for i in range(600)], LABELS_SCHEMA
    )


def test_ftrl_matches_published_update_rule():
    texts = ["a b a", "B! B! B!", "", "b a c"]
    labels = [1, 0, 0, 1]
    ftrl = Ftrl(bits=8, l1=0.05, epochs=3)
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i: int) -> float:
        thresholded = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -thresholded / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for text, label in list(zip(texts, labels)) * 3:
        counts = Counter(hash_ngrams(pa.array([text]), 8)[0].ravel())
        x = {0: 1} | {i: count / len(text.split()) for i, count in counts.items()}
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * value for i, value in x.items())))
            - label
        )
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += gradient**2

    learned_weights = ftrl.weights(
        *ftrl.learn(pa.table({"text": texts, "label": labels}))
    )

    np.testing.assert_allclose(
        learned_weights, [get_weight(i) for i in range(256)], atol=1e-6
    )


def test_learns_word_order_across_shards_regardless_of_partitioning(
    phrases, monkeypatch
):
    monkeypatch.setattr(quality, "SHARD_ROWS", 200)
    docs_df, labels_df = phrases

    model = QualityModel.fit(docs_df, labels_df)

    assert (
        model.classify(docs_df)
        .where("doc_id >= 600 AND predicted = doc_id % 2")
        .count()
        > 285
    )
    refitted_model = QualityModel.fit(
        docs_df.repartition(5), labels_df.union(labels_df)
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights, rtol=1e-6)


def test_fit_respects_max_training_rows(phrases):
    assert (
        0
        < np.count_nonzero(QualityModel.fit(*phrases, max_training_rows=3).weights)
        < 3 * 14 * 4
    )


def test_scores_edge_case_texts_and_filters_rejected_rows(spark, phrases):
    model = QualityModel.fit(*phrases)
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "fox red", "red fox"])
    )

    scored = collect_sorted_rows(
        model.classify(with_conflicting_columns(df, "score")),
        "doc_id",
        "score",
        "predicted",
    )

    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert scored[0][1] == scored[1][1] == scored[2][1] and [
        row[2] for row in scored[-2:]
    ] == [0, 1]
    assert collect_sorted_rows(model.accepted(df)) == [
        row for row in collect_sorted_rows(df) if scored[row[0]][2]
    ]


def test_scores_default_to_half_without_valid_labels(spark):
    docs_df = documents(spark, ["a", None])
    model = QualityModel.fit(
        docs_df,
        create_small_df(spark, [(0, None), (None, 1), (1, 7), (5, 0)], LABELS_SCHEMA),
    )

    assert (
        collect_sorted_rows(model.classify(docs_df), "score", "predicted")
        == [(0.5, 1)] * 2
    )
    assert model.classify(documents(spark, [])).count() == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_data, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(small_data, "labels")}
    held_out_ids = {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    create_small_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")

    scores = collect_sorted_rows(queries.quality_scores(spark, small_data))

    assert {row[0] for row in scores if row[1]} == held_out_ids
    assert (
        np.mean(
            [
                scores[doc_id][3] == labels[doc_id]
                for doc_id in held_out_ids & labels.keys()
            ]
        )
        > 0.98
    )
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores
