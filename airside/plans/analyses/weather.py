"""Analyses of arrival delay by weather at the origin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
)

from airside.functions.aggregates import total
from airside.functions.distributions import SIGNIFICANCE_LEVEL
from airside.functions.operations import WEATHER_KINDS
from airside.operators.distribution_tests import pairwise_ks_tests
from airside.operators.frequencies import Frequencies
from airside.operators.mean_tests import one_way_anova, pairwise_t_tests
from airside.operators.normality import shapiro_wilk
from airside.operators.outliers import Fences, is_within_iqr
from airside.operators.shapes import box_summary, density_curve
from airside.operators.weather import join_weather, sheet_to_long
from airside.sources.tables import read_table, read_weather
from airside.sources.workspace import materialize

WEATHER_CODES = range(len(WEATHER_KINDS))


def weather_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide weather sheet to one encoded observation per day and city."""
    return sheet_to_long(read_weather(spark, data_dir))


def flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join origin and destination weather to each flight, falling back to another city in the state if missing."""
    flights = join_weather(
        read_table(spark, data_dir, "flights"), read_weather(spark, data_dir)
    )
    return flights.select(
        "flight_id",
        "city_column_org",
        "weather_code_org",
        "city_column_dest",
        "weather_code_dest",
    )


def _with_origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    joined_df = join_weather(
        flights, read_weather(spark, data_dir), {"org": "origin_city_name"}
    )
    return joined_df.withColumnRenamed("weather_code_org", "weather_code")


def _delay_counts(
    flights: DataFrame, *extra_keys: str
) -> tuple[DataFrame, Frequencies]:
    """Count flights by weather code, arrival delay and ``extra_keys`` in a single scan, including null groups."""
    counts = materialize(
        flights.groupBy("weather_code", "arr_delay", *extra_keys).count()
    )
    return counts, Frequencies.of(
        counts, "arr_delay", ["weather_code"], weight=F.sum("count")
    )


def _quartiles(delays: Frequencies) -> dict[str, Column]:
    """Build ``q1`` and ``q3`` lookups by weather code. With only four codes, literals are used to avoid a join."""
    lookup = {
        row.weather_code: row.asDict()
        for row in delays.summary().select("weather_code", "q1", "q3").collect()
    }

    def build_quartile_array(name: str) -> Column:
        return array(
            *[
                lit(lookup.get(code, {}).get(name)).cast("double")
                for code in WEATHER_CODES
            ]
        )

    return {
        name: get(build_quartile_array(name), "weather_code") for name in ("q1", "q3")
    }


def _with_quartiles(delays: Frequencies) -> Frequencies:
    return Frequencies(delays.rows.withColumns(_quartiles(delays)), delays.keys)


def weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay by weather type, and test delays within the interquartile range for normality."""
    counts, delays = _delay_counts(_with_origin_weather(spark, data_dir))
    quartiles = _quartiles(delays)
    iqr_delays = Frequencies(delays.rows.withColumns(quartiles), delays.keys).where(
        is_within_iqr(col("value"))
    )
    shapiro_w = shapiro_wilk(iqr_delays).select(
        "weather_code", col("w_stat").alias("shapiro_w")
    )

    delay, count = col("arr_delay"), col("count")
    n_null = total(when(delay.isNull(), count))
    n_within_iqr = total(when(is_within_iqr(delay), count))
    known_weather_counts = counts.where(isnotnull("weather_code")).withColumns(
        quartiles
    )
    summary_df = known_weather_counts.groupBy("weather_code").agg(
        F.sum(count).alias("n_flights"),
        n_null.alias("n_null"),
        (n_null / counts.agg(total(count)).first()[0]).alias("null_share"),
        try_divide(F.sum(delay * count), F.sum(count) - n_null).alias("mean_delay"),
        F.max("q1").alias("q1"),
        F.max("q3").alias("q3"),
        n_within_iqr.alias("n_middle"),
        try_divide(
            F.sum(when(is_within_iqr(delay), delay * count)), n_within_iqr
        ).alias("mean_middle"),
    )
    return summary_df.join(shapiro_w, "weather_code", "left")


def weather_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on the delays within each weather type's interquartile range."""
    delays = Frequencies.of(
        _with_origin_weather(spark, data_dir), "arr_delay", ["weather_code"]
    )
    result_df = shapiro_wilk(_with_quartiles(delays).where(is_within_iqr(col("value"))))
    return result_df.withColumn("is_normal", col("p_value") >= SIGNIFICANCE_LEVEL)


def weather_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrival delays within the interquartile range by month, pivoted to one column per weather type.

    A delay is included only if it lies strictly between the first and third quartiles of its weather type.
    """
    flights = _with_origin_weather(spark, data_dir).where(isnotnull("fl_date"))
    counts, delays = _delay_counts(
        flights.withColumn("month", month("fl_date")), "month"
    )
    weighted_iqr_delay = when(
        is_within_iqr(col("arr_delay")), col("arr_delay") * col("count")
    )
    agg_exprs = [
        total(when(col("weather_code") == code, weighted_iqr_delay)).alias(
            f"delay_{weather_type}"
        )
        for code, weather_type in enumerate(WEATHER_KINDS)
    ]
    return counts.withColumns(_quartiles(delays)).groupBy("month").agg(*agg_exprs)


def delay_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for arrival delay, overall and by weather type."""
    label = get(lit(list(WEATHER_KINDS)), "weather_code")
    flights = _with_origin_weather(spark, data_dir).withColumn(
        "group_name", explode(array(lit("all"), label))
    )
    box_stats = box_summary(Frequencies.of(flights, "arr_delay", ["group_name"]))
    return box_stats.withColumnRenamed("median", "median_delay")


def weather_delay_density(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Estimate the density of arrival delay by weather type, excluding outliers beyond each type's Tukey fences."""
    delays = Frequencies.of(
        _with_origin_weather(spark, data_dir), "arr_delay", ["weather_code"]
    )
    within_fences = Fences.around(col("q1"), col("q3")).keeps(col("value"))
    return density_curve(_with_quartiles(delays).where(within_fences), points)


def weather_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA to test whether mean arrival delay is equal across weather types."""
    result_df = one_way_anova(
        _with_origin_weather(spark, data_dir),
        "arr_delay",
        "weather_code",
        WEATHER_CODES,
    )
    return result_df.withColumnRenamed("significant", "groups_differ")


def weather_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests on arrival delay by weather type. P-values are not adjusted for multiple comparisons."""
    result_df = pairwise_t_tests(
        _with_origin_weather(spark, data_dir),
        "arr_delay",
        "weather_code",
        WEATHER_CODES,
    )
    return result_df.where("n_a > 0 AND n_b > 0").withColumnsRenamed(
        {"level_a": "code_a", "level_b": "code_b"}
    )


def weather_distribution_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival delay distributions, including spread and tails, for each pair of weather types.

    ``ks_stat`` is the exact Kolmogorov-Smirnov statistic, and ``at_delay`` is the smallest delay at which it is
    attained. P-values are asymptotic and are not adjusted for ties or multiple comparisons.
    """
    result_df = pairwise_ks_tests(
        _with_origin_weather(spark, data_dir),
        "arr_delay",
        "weather_code",
        WEATHER_CODES,
    )
    return result_df.toDF(
        "code_a",
        "code_b",
        "n_a",
        "n_b",
        "ks_stat",
        "at_delay",
        "p_value",
        "distributions_differ",
    )
