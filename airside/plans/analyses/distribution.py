"""Analyses of the arrival delay distribution, including normality and zero-mean tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airside.functions.distributions import SIGNIFICANCE_LEVEL
from airside.functions.randomness import DEFAULT_SEED
from airside.operators import normality, shapes
from airside.operators.frequencies import Frequencies
from airside.operators.joins import add_missing_labels
from airside.operators.mean_tests import with_one_sample_t
from airside.operators.outliers import group_by_cleaning_method, fit_outlier_rules
from airside.operators.reshape import union_all
from airside.operators.sampling import replicate_means
from airside.sources.reports import publish_report
from airside.sources.tables import read_table
from airside.sources.workspace import materialize, resolve_output_dir

REPLICATES = 2000
REPLICATE_SIZE = 75


def _arrival_delays(spark: SparkSession, data_dir: str) -> Frequencies:
    return Frequencies.of(read_table(spark, data_dir, "flights"), "arr_delay")


def _remove_outliers(delays: Frequencies) -> Frequencies:
    zscore_rule, _ = fit_outlier_rules(delays)
    return delays.where(zscore_rule.keeps(col("value")))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test arrival delay for normality and zero mean, on all flights and after applying each outlier rule."""
    methods = ("all", "zscore", "iqr")
    summary = group_by_cleaning_method(
        _arrival_delays(spark, data_dir), *methods
    ).summary()
    summary = add_missing_labels(summary, "cleaning", methods).fillna({"n": 0})
    test_results = normality.with_moment_tests(
        with_one_sample_t(summary, fewest=normality.MIN_MOMENT_TEST_SAMPLES)
    )
    return test_results.select(
        "cleaning",
        "n",
        *[col(name).alias(f"{name}_delay") for name in ("mean", "median", "sd")],
        "t_stat",
        "t_p",
        "skew_z",
        "skew_p",
        "kurtosis_z",
        "kurtosis_p",
        "k_squared",
        "normal_p",
        (col("normal_p") >= SIGNIFICANCE_LEVEL).alias("is_normal"),
        (col("t_p") >= SIGNIFICANCE_LEVEL).alias("mean_is_zero"),
    )


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on all arrival delays retained by each outlier rule."""
    methods = ("zscore", "iqr")
    test_results = normality.shapiro_wilk(
        group_by_cleaning_method(_arrival_delays(spark, data_dir), *methods)
    )
    return add_missing_labels(test_results, "cleaning", methods).fillna(
        {"n": 0, "p_reliable": False}
    )


def delay_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute equal-width histograms of arrival delay, with and without outliers."""
    delays = _arrival_delays(spark, data_dir)
    return union_all(
        shapes.histogram(frequencies, bins).select(lit(method).alias("cleaning"), "*")
        for method, frequencies in {
            "all": delays,
            "zscore": _remove_outliers(delays),
        }.items()
    )


def delay_density(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of arrival delay, excluding outliers."""
    return shapes.density_curve(
        _remove_outliers(_arrival_delays(spark, data_dir)), points
    )


def delay_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot data for arrival delay, excluding outliers."""
    return shapes.normal_qq(_remove_outliers(_arrival_delays(spark, data_dir)))


def _normality_of_means(means: DataFrame) -> DataFrame:
    frequencies = Frequencies.of(
        means.withColumn("sample_size", F.size("members")),
        "sample_mean",
        ["sample_size"],
    )
    summary = normality.with_moment_tests(frequencies.summary()).drop("m2", "m3", "m4")
    shapiro_results = normality.shapiro_wilk(frequencies).select(
        "sample_size",
        col("w_stat").alias("shapiro_w"),
        col("p_value").alias("shapiro_p"),
    )
    return summary.join(shapiro_results, "sample_size")


def resampled_means(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = REPLICATES,
    size: int = REPLICATE_SIZE,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Build the sampling distribution of mean arrival delay from many small random samples of flights.

    Also publishes the ``normality_of_means`` report, which summarizes the means and tests them for normality.
    """
    means = materialize(
        replicate_means(
            read_table(spark, data_dir, "flights"), "arr_delay", replicates, size, seed
        )
    )
    publish_report(
        _normality_of_means(means),
        resolve_output_dir(spark, "resampled_means", output),
        "normality_of_means",
    )
    return means.withColumnRenamed("members", "flight_ids")
