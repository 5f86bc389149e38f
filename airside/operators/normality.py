"""Statistical tests of whether a measure is normally distributed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cbrt,
    ceil,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    ln,
    log1p,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

from airside.functions.distributions import (
    normal_quantile,
    normal_two_sided,
    normal_upper_tail,
    evaluate_polynomial,
    reported_p_value,
)
from airside.operators.frequencies import Frequencies
from airside.session import shuffle_partitions

MIN_MOMENT_TEST_SAMPLES = 8
SHAPIRO_RELIABLE_SIZES = (3, 5000)

# Royston (1992): corrections to the two outermost weights, as polynomials in 1 / sqrt(n), constant term first.
_OUTERMOST_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Royston (1992): the normalizing transform of W, as polynomials in n for 4 <= n <= 11 and in ln(n) for n > 11.
_SMALL_GAMMA = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def has_testable_moments() -> Column:
    """Check that a :meth:`Frequencies.summary` row has enough samples and nonzero variance for the moment tests."""
    return (col("n") >= MIN_MOMENT_TEST_SAMPLES) & (col("m2") > 0)


def _skewness_score(n: Column, skewness: Column) -> Column:
    """Compute the z-score of the skewness test from D'Agostino (1970)."""
    scaled = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # The kurtosis of the sample skewness approaches 3 as n grows, so compute its excess directly to keep precision.
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared_minus_one = excess_kurtosis / (1 + sqrt(1 + excess_kurtosis / 2))
    return asinh(scaled * sqrt(w_squared_minus_one / 2)) / sqrt(
        log1p(w_squared_minus_one) / 2
    )


def _kurtosis_score(n: Column, kurtosis: Column) -> Column:
    """Compute the z-score of the kurtosis test from Anscombe and Glynn (1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / skew**2))
    cube_root = cbrt(try_divide(1 - 2 / a, 1 + standardized * sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - cube_root) / sqrt(2 / (9 * a))


def with_moment_tests(summary: DataFrame) -> DataFrame:
    """Add the skewness, kurtosis and omnibus K-squared tests to the output of :meth:`Frequencies.summary`."""
    n, m2 = col("_size"), col("m2")
    return (
        summary.withColumn(
            "_size", when(has_testable_moments(), col("n").cast("double"))
        )
        .withColumns(
            {
                "skew_z": _skewness_score(n, try_divide("m3", m2**1.5)),
                "kurtosis_z": _kurtosis_score(n, try_divide("m4", m2**2)),
            }
        )
        .withColumn("k_squared", col("skew_z") ** 2 + col("kurtosis_z") ** 2)
        .withColumns(
            {
                "skew_p": reported_p_value(normal_two_sided(col("skew_z"))),
                "kurtosis_p": reported_p_value(normal_two_sided(col("kurtosis_z"))),
                "normal_p": reported_p_value(exp(-col("k_squared") / 2)),
            }
        )
        .drop("_size")
    )


def _normal_scores(frequencies: Frequencies) -> DataFrame:
    """Return one row per observation with its ``residual``, ``depth`` (rank from the nearer end) and normal ``score``.

    Each run of tied values is repartitioned in chunks of about sqrt(n) positions to avoid data skew.
    """
    n, position = col("n"), col("position")
    chunk_size = ceil(sqrt(n))
    run_end = col("before") + col("weight")
    chunks = (
        frequencies.ranked()
        .withColumn("first", explode(sequence(col("before") + 1, run_end, chunk_size)))
        .withColumn("last", least(col("first") + chunk_size - 1, run_end))
        .repartition(
            shuffle_partitions(frequencies.rows.sparkSession),
            *frequencies.keys,
            "first",
        )
    )
    return (
        chunks.withColumn("position", explode(sequence("first", "last")))
        .withColumn("depth", least(position, n + 1 - position))
        .withColumn("p", (col("depth") - 3 / 8) / (n + 1 / 4))
        .withColumns(
            {
                "residual": col("value") - col("mean"),
                "score": normal_quantile(col("p")) * signum(n + 1 - 2 * position),
            }
        )
    )


def _w_statistic() -> Column:
    """Compute the W statistic from the aggregates in :func:`shapiro_wilk`.

    The weights are proportional to the normal scores, except for the outermost pair and, when
    n > 5, the second pair.
    """
    n, score_ss = col("n"), col("score_ss")
    u = 1 / sqrt(n)
    adjust_second_pair = (n > 5).cast("double")
    a1 = col("score_1") / sqrt(score_ss) + evaluate_polynomial(u, _OUTERMOST_WEIGHT)
    a2 = (
        col("score_2") / sqrt(score_ss) + evaluate_polynomial(u, _SECOND_WEIGHT)
    ) * adjust_second_pair
    m1 = col("score_1")
    m2 = col("score_2") * adjust_second_pair
    span_1, span_2 = col("span_1"), col("span_2")
    inner_scale = sqrt(
        try_divide(1 - 2 * a1**2 - 2 * a2**2, score_ss - 2 * m1**2 - 2 * m2**2)
    )
    weighted_sum = (
        a1 * span_1
        + a2 * span_2
        + inner_scale * (col("product") - m1 * span_1 - m2 * span_2)
    )
    numerator = when(n == 3, span_1**2 / 2).otherwise(weighted_sum**2)
    return when(
        (n >= 3) & (span_1 > 0), least(numerator / col("residual_ss"), lit(1.0))
    )


def _w_score() -> Column:
    """Convert W to a z-score with Royston's transform. The result is null when W is 1."""
    n = col("n").cast("double")
    log_one_minus_w = ln(1 - col("w_stat"))
    small_n_centred = -ln(
        evaluate_polynomial(n, _SMALL_GAMMA) - log_one_minus_w
    ) - evaluate_polynomial(n, _SMALL_MEAN)
    large_n_centred = log_one_minus_w - evaluate_polynomial(ln(n), _LARGE_MEAN)
    return when(
        n <= 11, small_n_centred / exp(evaluate_polynomial(n, _SMALL_LOG_SD))
    ).otherwise(large_n_centred / exp(evaluate_polynomial(ln(n), _LARGE_LOG_SD)))


def shapiro_wilk(frequencies: Frequencies) -> DataFrame:
    """Run the Shapiro-Wilk test on all values of each group. Returns ``n``, ``w_stat``, ``p_value``, ``p_reliable``.

    The statistic and its p-value are null for groups that are constant or have fewer than three values.
    """
    n, w = col("n"), col("w_stat")
    score = col("score")
    residual = col("residual")
    depth = col("depth")
    aggregates = (
        _normal_scores(frequencies)
        .groupBy(*frequencies.keys)
        .agg(
            count("*").alias("n"),
            F.sum(score * score).alias("score_ss"),
            F.sum(residual * residual).alias("residual_ss"),
            F.sum(score * residual).alias("product"),
            *[F.max(when(depth == d, score)).alias(f"score_{d}") for d in (1, 2)],
            *[
                F.sum(when(depth == d, residual * signum(score))).alias(f"span_{d}")
                for d in (1, 2)
            ],
        )
    )
    p_value = (
        when(n == 3, 6 / math.pi * (asin(sqrt(w)) - math.pi / 3))
        .when(w == 1, 1.0)
        .otherwise(normal_upper_tail(col("w_score")))
    )
    return (
        aggregates.withColumn("w_stat", _w_statistic())
        .withColumn("w_score", _w_score())
        .select(
            *frequencies.keys,
            n,
            w,
            reported_p_value(p_value).alias("p_value"),
            n.between(*SHAPIRO_RELIABLE_SIZES).alias("p_reliable"),
        )
    )
