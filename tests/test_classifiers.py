"""Tests for the cancellation and delay-cause classifiers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from airside.ml.classifiers import (
    RandomForest,
    LabelledSet,
    Logistic,
    DecisionTree,
    label_probability,
)
from airside.ml.features import CLASSIFIER_FEATURES
from tests.support import points, collect_sorted_rows

pytestmark = pytest.mark.models

FEATURES = list(CLASSIFIER_FEATURES)


@pytest.fixture(scope="module")
def rings(spark):
    """Return three classes in concentric rings that are not linearly separable. Labels 0, 2 and 4 are unused."""
    vectors = np.random.default_rng(5).normal(size=(3000, 2))
    ring_index = np.digitize(np.linalg.norm(vectors, axis=1), [0.9, 1.5])
    return points(spark, vectors, (2 * ring_index + 1).tolist())


def test_random_forest_is_independent_of_partitioning(rings):
    def fit_and_predict(train_df):
        model = RandomForest(trees=3, depth=4).fit(LabelledSet.of(train_df), seed=1)
        return collect_sorted_rows(model.predict(rings), "id", "probability")

    assert fit_and_predict(rings.repartition(3)) == fit_and_predict(
        rings.orderBy(desc("id"))
    )


def test_max_training_rows_limits_tree_size_but_leaf_probabilities_use_all_rows(spark):
    rng = np.random.default_rng(8)
    noise_df = points(
        spark, rng.normal(size=(4000, 3)), rng.integers(0, 3, 4000).tolist()
    )
    train_set = LabelledSet.of(noise_df)

    tree = DecisionTree(max_training_rows=100).fit(train_set, seed=1)

    accuracy, confidence = (
        tree.predict(noise_df)
        .selectExpr("avg(int(label = prediction))", "avg(array_max(probability))")
        .first()
    )
    assert (
        tree.fitted.numNodes
        < 200
        < 1000
        < DecisionTree().fit(train_set, seed=1).fitted.numNodes
    )
    assert (
        RandomForest(trees=3, max_training_rows=100)
        .fit(train_set, seed=1)
        .fitted.totalNumNodes
        < 3 * 200
    )
    assert confidence == pytest.approx(accuracy) and accuracy < 0.5


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_predicted_with_probability_one(spark, label):
    single_class_df = points(spark, [[0], [1]], [label, label])

    predictions_df = (
        Logistic().fit(LabelledSet.of(single_class_df), seed=1).predict(single_class_df)
    )

    assert (
        collect_sorted_rows(predictions_df.select("prediction", label_probability(1)))
        == [(label, label)] * 2
    )
