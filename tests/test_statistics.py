"""Tests for statistical operators on small datasets with known results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql.functions import col

from airside.operators import shapes
from airside.operators.correlation import correlation_matrix
from airside.operators.frequencies import Frequencies
from airside.operators.line_fit import fit_line
from airside.operators.mean_tests import one_way_anova, pairwise_t_tests
from airside.operators.normality import shapiro_wilk, with_moment_tests
from airside.operators.ordering import SLICE_COLUMN
from airside.operators.outliers import drop_delay_outliers, drop_iqr_outliers
from airside.sources.tables import create_small_df
from tests import brute_force
from tests.support import collect_sorted_rows

# The weights of eleven men, from Shapiro and Wilk (1965).
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


@pytest.fixture(autouse=True)
def many_slices(setting):
    """Disable AQE partition coalescing so small tables span multiple partitions, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_grouped_df(spark, **groups):
    return create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )


def collect_by_name(df):
    return {row.name: row for row in df.collect()}


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    strategies.lists(
        strategies.floats(-1e6, 1e6) | strategies.sampled_from([0.0, -0.0, 7.0]),
        min_size=2,
    )
)
def test_summary_matches_numpy_for_any_values(spark, values):
    summary = (
        Frequencies.of(make_grouped_df(spark, a=[*values, None]), "x").summary().first()
    )

    expected = [
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert list(summary[:8]) == pytest.approx(expected, abs=1e-6)


def test_ranks_group_values_across_partitions_with_data_skew(spark):
    rng = np.random.default_rng(1)
    groups = {
        "hot": [*rng.normal(size=2000), *[0.25] * 1000],
        "other": list(rng.exponential(size=500)),
    }
    frequencies = Frequencies.of(make_grouped_df(spark, **groups), "x", ["name"])

    summaries = collect_by_name(frequencies.summary())
    shapiro_results = collect_by_name(shapiro_wilk(frequencies))

    assert frequencies.rows.select(SLICE_COLUMN).distinct().count() > 4
    for name, sample in groups.items():
        row = summaries[name]
        assert [row.q1, row.median, row.q3] == pytest.approx(
            np.quantile(sample, [0.25, 0.5, 0.75])
        )
        assert shapiro_results[name].w_stat == pytest.approx(
            brute_force.shapiro_w(np.array(sample)), rel=1e-12
        )


def test_shapiro_wilk_matches_published_values_and_skips_untestable_groups(spark):
    df = make_grouped_df(
        spark,
        men=WEIGHTS,
        even=range(1, 21),
        five=range(1, 6),
        three=[1, 2, 4],
        two=[1, 2],
        flat=[0.1] * 9,
    )

    results = collect_by_name(shapiro_wilk(Frequencies.of(df, "x", ["name"])))

    assert results["men"][1:] == pytest.approx((11, 0.788815, 0.006704, True), abs=1e-6)
    assert results["even"][1:] == pytest.approx((20, 0.96038, 0.5514, True), abs=1e-4)
    assert results["five"][1:] == pytest.approx((5, 0.98676, 0.9672, True), abs=1e-4)
    assert results["three"][1:] == pytest.approx((3, 0.96429, 0.6369, True), abs=1e-4)
    assert results["two"][1:] == (2, None, None, False)
    assert results["flat"][1:] == (9, None, None, True)


def test_moment_tests_match_published_values_and_skip_untestable_groups(spark):
    df = make_grouped_df(spark, men=WEIGHTS, few=range(7), two=[1, 2], flat=[0.1] * 30)

    results = collect_by_name(
        with_moment_tests(Frequencies.of(df, "x", ["name"]).summary())
    )

    men = results.pop("men")
    assert (men.skew_z, men.kurtosis_z, men.k_squared) == pytest.approx(
        (2.778858, 2.304824, 13.034263)
    )
    assert (men.skew_p, men.kurtosis_p, men.normal_p) == pytest.approx(
        (0.005455, 0.021176, 0.001478), abs=1e-6
    )
    assert {(row.skew_z, row.kurtosis_p, row.normal_p) for row in results.values()} == {
        (None, None, None)
    }


def test_t_test_pools_variance_and_is_null_where_undefined(spark):
    df = make_grouped_df(
        spark, a=[1, 2, 3, None], b=[4, 5, 6], c=[0.1] * 3, d=[0.7] * 7
    )

    results = {
        (row.level_a, row.level_b): row[-3:]
        for row in pairwise_t_tests(df, "x", "name", "abcde").collect()
    }

    assert results["a", "b"] == pytest.approx((-3.674235, 0.021312, True), abs=1e-6)
    assert results["c", "d"] == results["a", "e"] == (None, None, None)


def test_two_group_anova_f_statistic_equals_t_squared(spark):
    df = make_grouped_df(spark, a=[1, 2, 3], b=[4, 5, 6])

    two_group_result, one_group_result = (
        one_way_anova(df, "x", "name", levels).first() for levels in ("abc", "ac")
    )

    assert two_group_result == pytest.approx(
        (2, 6, 13.5, 4, 13.5, 0.021312, True), abs=1e-6
    )
    assert one_group_result == (1, 3, 0, 2, None, None, None)


def test_fit_line_handles_degenerate_groups(spark):
    points_by_group = {
        "perfect": [(x / 10, 0.3 * x + 1) for x in range(9)],
        "upright": [(0.1, y) for y in range(5)],
        "level": [(x, 0.1) for x in range(5)],
        "two": [(0, 1), (1, 3), (None, 5)],
    }
    rows = [
        (name, *point) for name in points_by_group for point in points_by_group[name]
    ]

    fits_df = fit_line(
        create_small_df(spark, rows, "name string, x double, y double"),
        col("x"),
        col("y"),
        ["name"],
    )

    fits = collect_by_name(
        fits_df.select("slope", "slope_se", "slope_p", "r_squared", "name")
    )
    assert fits["perfect"][:4] == (pytest.approx(3), 0, None, pytest.approx(1))
    assert fits["upright"][:4] == (None, None, None, None)
    assert fits["level"][:4] == (0, 0, None, None)
    assert fits["two"][:4] == (2, None, None, pytest.approx(1))


def test_correlation_matrix_merges_partitions_and_is_numerically_stable_with_large_offsets(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 50, 300).astype(float), "flat": 0.1, "empty": np.nan}
    )
    pdf["b"] = (pdf.a + rng.integers(0, 50, 300)).where(pdf.index > 120)
    pdf["flat_beside_b"] = pdf.a.where(pdf.b.isna(), 0.3)
    df = spark.createDataFrame(pdf.assign(a=pdf.a + 1e12)).replace(float("nan"), None)

    matrix = (
        correlation_matrix(df, list(pdf)).toPandas().set_index(["column_a", "column_b"])
    )

    assert matrix.loc["a", "b"].tolist() == matrix.loc["b", "a"].tolist()
    assert matrix.loc["a", "b"].tolist() == pytest.approx(
        [179, pdf.a.corr(pdf.b)], rel=1e-5
    )
    assert (
        matrix.pearson_r["a", "a"]
        == matrix.pearson_r["flat_beside_b", "flat_beside_b"]
        == 1
    )
    assert (
        matrix.pearson_r[[("a", "flat"), ("b", "flat_beside_b"), ("empty", "a")]]
        .isna()
        .all()
    )
    assert (len(matrix), matrix.n["empty", "a"]) == (25, 0)


def test_drops_outlier_with_z_score_of_exactly_three(spark):
    def collect_inliers(delays):
        return collect_sorted_rows(
            drop_delay_outliers(
                create_small_df(spark, [[x] for x in delays], "arr_delay double")
            )
        )

    assert (
        collect_inliers([0] * 8 + [None, 10])
        == [(None, pytest.approx(-1 / 3))] + [(0, pytest.approx(-1 / 3))] * 8
    )
    assert collect_inliers([0.1] * 7) == [(0.1, 0)] * 7


def test_box_plot_fences_are_inclusive(spark):
    df = make_grouped_df(spark, a=[-1, 2, 3, 4, 100, None])

    assert collect_sorted_rows(drop_iqr_outliers(df, "x")) == [
        ("a", x, -1, 7) for x in (-1, 2, 3, 4)
    ]
    assert shapes.box_summary(Frequencies.of(df, "x", ["name"])).first() == (
        "a",
        5,
        2,
        3,
        4,
        -1,
        4,
        0,
        1,
    )


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    edge_histogram_df = shapes.histogram(
        Frequencies.of(make_grouped_df(spark, a=range(0, 701, 7)), "x"), bins=100
    )
    constant_histogram_df = shapes.histogram(
        Frequencies.of(make_grouped_df(spark, a=[3, 3]), "x"), bins=2
    )

    assert collect_sorted_rows(edge_histogram_df) == [
        (i, 7 * i, 7 * i + 7, 1 + (i == 99)) for i in range(100)
    ]
    assert collect_sorted_rows(constant_histogram_df) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 2),
    ]
