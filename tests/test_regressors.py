"""Tests for the delay regression models."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from airside.ml.features import DELAY_FEATURES
from airside.plans.models import delay
from tests.support import points, started

pytestmark = pytest.mark.models


@pytest.fixture(scope="module")
def runs(spark, small_data):
    linear_jobs = (delay.linear_delay, delay.ridge_delay, delay.quadratic_delay)
    tree_jobs = (
        delay.compare_regressors,
        delay.feature_importance,
        delay.boosted_delay,
        delay.forest_delay,
    )
    with started(
        {
            job.__name__: partial(job, spark, small_data)
            for job in (*tree_jobs, *linear_jobs)
        }
    ) as futures:
        yield futures


def test_no_delay_cause_indicator_has_highest_feature_importance(runs):
    ranking = (
        runs["feature_importance"]
        .result()
        .toPandas()
        .sort_values("importance_rank")
        .set_index("feature")
    )

    assert (
        sorted(ranking.index) == sorted(DELAY_FEATURES)
        and ranking.index[0] == "d_type_0"
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert ranking.importance["cancelled"] == 0
