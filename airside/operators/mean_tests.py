"""Hypothesis tests for means, computed from each group's count, mean and sum of squares."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide, when

from airside.functions.aggregates import sum_of_squares
from airside.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    f_upper_tail,
    reported_p_value,
    t_two_sided,
)
from airside.operators.reshape import explode_variants


def _with_significance(results_df: DataFrame, p_value: Column) -> DataFrame:
    return results_df.withColumn("p_value", reported_p_value(p_value)).withColumn(
        "significant", col("p_value") < SIGNIFICANCE_LEVEL
    )


def with_one_sample_t(
    summary_df: DataFrame, expected_mean: float = 0.0, fewest: int = 2
) -> DataFrame:
    """Add the one-sample ``t_stat`` and two-sided p-value ``t_p``, computed from ``n``, ``mean`` and ``sd``."""
    n = col("n")
    t_stat = when(
        n >= fewest, try_divide((col("mean") - expected_mean) * sqrt(n), "sd")
    )
    return summary_df.withColumn("t_stat", t_stat).withColumn(
        "t_p", reported_p_value(t_two_sided(col("t_stat"), n - 1))
    )


def _level_moments(
    df: DataFrame, value_col: str, group_col: str, levels: Sequence
) -> DataFrame:
    """Aggregate to a single row with ``n_i``, ``mean_i`` and ``ss_i`` for each group ``levels[i]``."""
    moments = []
    for i, level in enumerate(levels):
        level_value = when(col(group_col) == level, col(value_col))
        moments += [
            count(level_value).alias(f"n_{i}"),
            avg(level_value).alias(f"mean_{i}"),
            sum_of_squares(level_value).alias(f"ss_{i}"),
        ]
    return df.agg(*moments)


def pairwise_t_tests(
    df: DataFrame, value_col: str, group_col: str, levels: Sequence
) -> DataFrame:
    """Run two-sided pooled-variance t-tests, returning one row per pair of ``levels`` of ``group_col``.

    ``t_stat`` is for ``level_a`` minus ``level_b``. It is null, as are ``p_value`` and ``significant``,
    when either sample is empty or the pooled variance is zero or undefined.
    """

    def get_level_columns(i: int, suffix: str) -> dict[str, Column]:
        moments = {
            f"{name}_{suffix}": col(f"{name}_{i}") for name in ("n", "mean", "ss")
        }
        return {f"level_{suffix}": lit(levels[i]), **moments}

    pairs = explode_variants(
        get_level_columns(a, "a") | get_level_columns(b, "b")
        for a, b in combinations(range(len(levels)), 2)
    )
    n_a = col("n_a").cast("double")
    n_b = col("n_b").cast("double")
    dof = n_a + n_b - 2
    standard_error = sqrt(
        try_divide((col("ss_a") + col("ss_b")) * (n_a + n_b), dof * n_a * n_b)
    )
    results_df = (
        _level_moments(df, value_col, group_col, levels)
        .select(pairs)
        .withColumn("t_stat", try_divide(col("mean_a") - col("mean_b"), standard_error))
        .select("level_a", "level_b", "n_a", "n_b", "mean_a", "mean_b", "t_stat")
    )
    return _with_significance(results_df, t_two_sided(col("t_stat"), dof))


def one_way_anova(
    df: DataFrame, value_col: str, group_col: str, levels: Sequence
) -> DataFrame:
    """Run a one-way ANOVA across the non-empty ``levels`` of ``group_col``, returning a single row."""
    level_indices = range(len(levels))
    sizes = [col(f"n_{i}") for i in level_indices]
    means = [coalesce(f"mean_{i}", lit(0.0)) for i in level_indices]
    grand_mean = try_divide(sum(n * mean for n, mean in zip(sizes, means)), sum(sizes))
    sum_squares_df = _level_moments(df, value_col, group_col, levels).select(
        sum((n > 0).cast("int") for n in sizes).alias("n_groups"),
        sum(sizes).alias("n"),
        coalesce(
            sum(n * (mean - grand_mean) ** 2 for n, mean in zip(sizes, means)), lit(0.0)
        ).alias("ss_between"),
        sum(col(f"ss_{i}") for i in level_indices).alias("ss_within"),
    )
    dof_between = col("n_groups") - 1
    dof_within = col("n") - col("n_groups")
    f_stat = try_divide(
        try_divide("ss_between", dof_between), try_divide("ss_within", dof_within)
    )
    return _with_significance(
        sum_squares_df.withColumn("f_stat", f_stat),
        f_upper_tail(col("f_stat"), dof_between, dof_within),
    )
