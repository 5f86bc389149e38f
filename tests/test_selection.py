"""Tests for cross-validation, grid search and the model comparisons that use them."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from airside.ml.classifiers import LabelledSet, RbfSvm
from airside.operators.sampling import sample_rows
from airside.sources.tables import read_table
from tests.support import points

pytestmark = pytest.mark.models


@pytest.fixture(scope="module")
def disc(spark):
    """Return a binary classification dataset with class 1 inside a circle and 10% label noise."""
    rng = np.random.default_rng(6)
    features = rng.normal(size=(1500, 2))
    labels = (np.linalg.norm(features, axis=1) < 1.1) ^ (rng.random(1500) < 0.1)
    return points(spark, features, labels.astype(int).tolist())


@pytest.fixture(scope="module")
def rare(disc):
    """Return an imbalanced version of ``disc`` with class 1 downsampled."""
    return disc.where("label = 0 OR id % 7 = 0")


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("selection"))


@pytest.fixture
def clusters(spark):
    labels = np.arange(60) % 3
    return points(
        spark,
        np.eye(3)[labels] + np.random.default_rng(2).normal(0, 0.05, (60, 3)),
        labels.tolist(),
    )


def test_large_svm_fits_classes_sequentially(clusters, monkeypatch):
    events, original_fit = [], LinearSVC.fit

    def fit_spy(estimator, train_df):
        events.append("start")
        fitted_model = original_fit(estimator, train_df)
        events.append("end")
        return fitted_model

    monkeypatch.setattr(LinearSVC, "fit", fit_spy)
    monkeypatch.setattr("airside.ml.classifiers._VALUES_OF_A_LARGE_MACHINE", 100)

    model = RbfSvm(landmarks=20).fit(LabelledSet.of(clusters, 1), seed=1)

    assert events == ["start", "end"] * 3
    assert model.predict(clusters).where("prediction != label").isEmpty()
