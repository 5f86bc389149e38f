"""Simple linear regression and Pearson correlation for any number of groups in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)

from airside.functions.aggregates import sum_of_squares, is_non_constant
from airside.functions.distributions import reported_p_value, t_two_sided

# A residual sum of squares below this fraction of the total is floating-point noise and counts as a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-14


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from centred sums of products and squares, or null if either variable is constant."""
    r = sxy / (sqrt(sxx) * sqrt(syy))
    return when((sxx > 0) & (syy > 0), greatest(least(r, lit(1.0)), lit(-1.0)))


def fit_line(
    df: DataFrame,
    x: Column,
    y: Column,
    keys: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Regress ``y`` on ``x`` per group by least squares, using the ``n`` rows where both are non-null.

    Returns ``pearson_r``, ``r_squared``, ``f_stat``, ``intercept`` and ``slope``. Each coefficient has a
    standard error (``_se``), t-statistic (``_t``) and two-sided p-value (``_p``). Division by zero
    yields null. ``also`` lists additional aggregates to compute in the same pass.
    """
    both_not_null = x.isNotNull() & y.isNotNull()
    pairs_df = df.withColumns(
        {
            "_x": when(both_not_null, x.cast("double")),
            "_y": when(both_not_null, y.cast("double")),
        }
    )
    moments_df = pairs_df.groupBy(*keys).agg(
        *also,
        count("_x").alias("n"),
        avg("_x").alias("mean_x"),
        avg("_y").alias("mean_y"),
        sum_of_squares("_x").alias("sxx"),
        sum_of_squares("_y").alias("syy"),
        when(is_non_constant("_x") & is_non_constant("_y"), regr_sxy("_y", "_x"))
        .otherwise(0.0)
        .alias("sxy"),
    )

    n, mean_x, sxx, syy, sxy = map(col, ("n", "mean_x", "sxx", "syy", "sxy"))
    slope = try_divide(sxy, sxx)
    raw_residual_ss = syy - slope * sxy
    residual_ss = when(raw_residual_ss <= _PERFECT_FIT_TOLERANCE * syy, 0.0).otherwise(
        raw_residual_ss
    )
    slope_se = sqrt(try_divide(residual_ss, (n - 2) * sxx))
    terms = ("intercept", "slope")
    return (
        moments_df.withColumns(
            {
                "pearson_r": pearson(sxy, sxx, syy),
                "slope": slope,
                "slope_se": slope_se,
                "intercept": col("mean_y") - slope * mean_x,
                "intercept_se": slope_se * sqrt(try_divide(sxx, n) + mean_x**2),
            }
        )
        .withColumns({f"{term}_t": try_divide(term, f"{term}_se") for term in terms})
        .withColumns(
            {"r_squared": col("pearson_r") ** 2, "f_stat": col("slope_t") ** 2}
        )
        .withColumns(
            {
                f"{term}_p": reported_p_value(t_two_sided(col(f"{term}_t"), n - 2))
                for term in terms
            }
        )
        .drop("sxx", "syy", "sxy")
    )
