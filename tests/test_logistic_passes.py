"""Test that logistic regression does not rescan its input for each iteration or hyperparameter setting."""

import numpy as np
import pytest

from airside.ml.classifiers import LabelledSet, Logistic
from tests.support import points


def make_noisy_points(spark, labels):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, len(labels)))
    return points(
        spark,
        vectors,
        [
            labels[index]
            for index in (vectors + rng.normal(size=vectors.shape)).argmax(1)
        ],
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_training_does_not_rescan_input_on_each_iteration(spark):
    df = make_noisy_points(spark, [0, 1])
    instrumented_df, rows_read = with_read_counter(df)

    model = Logistic().fit(
        LabelledSet(instrumented_df, LabelledSet.in_place(df).counts), seed=1
    )

    assert 300 <= rows_read.value <= 600
    assert model.weights[0, 0] < 0 < model.weights[0, 1]
