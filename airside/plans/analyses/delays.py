"""Daily and monthly delay trends, and delay propagation from departure to arrival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    median,
    month,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from airside.functions.nulls import all_not_null
from airside.functions.operations import has_plausible_delays, is_late, speed_mph
from airside.operators.line_fit import fit_line
from airside.operators.mean_tests import pairwise_t_tests
from airside.sources.tables import read_table

# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96


def daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and average arrival and weather delay for each day."""
    averages = [
        avg(name).alias(f"avg_{name}") for name in ("arr_delay", "weather_delay")
    ]
    flights = read_table(spark, data_dir, "flights").where(isnotnull("fl_date"))
    return flights.groupBy("fl_date").agg(count("*").alias("n_flights"), *averages)


def monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by the mean and median of daily average arrival and weather delay.

    Days are weighted equally, regardless of flight count. Rank 1 is the month with the highest delay.
    """
    daily_df = daily_delays(spark, data_dir)
    measures = {
        f"{name}_{delay}": aggregate(f"avg_{delay}_delay")
        for delay in ("arr", "weather")
        for name, aggregate in (("mean", avg), ("median", median))
    }
    # A month has at most 31 rows per year, so exact medians are cheap.
    monthly_df = daily_df.groupBy(month("fl_date").alias("month")).agg(
        count("*").alias("n_days"),
        *[measure.alias(f"{name}_delay") for name, measure in measures.items()],
    )
    return monthly_df.withColumns(
        {
            f"rank_{name}": row_number().over(
                Window.orderBy(desc_nulls_last(f"{name}_delay"), "month")
            )
            for name in measures
        }
    )


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late arrivals that departed late or made up time, and regress arrival delay on departure delay."""
    dep_delay = col("dep_delay")
    arr_delay = col("arr_delay")
    counts = [
        count_if(is_late(arr_delay)).alias("late_arrivals"),
        count_if(is_late(arr_delay) & is_late(dep_delay)).alias("departed_late"),
        count_if(is_late(arr_delay) & (arr_delay < dep_delay)).alias("made_up_time"),
    ]
    has_identifiers = isnotnull("fl_date") & isnotnull("mkt_carrier_fl_num")
    flights = read_table(spark, data_dir, "flights").where(has_plausible_delays())
    return fit_line(
        flights, when(has_identifiers, dep_delay), arr_delay, also=counts
    ).select(
        "late_arrivals",
        "departed_late",
        "made_up_time",
        try_divide("departed_late", "late_arrivals").alias("share_departed_late"),
        try_divide("made_up_time", "late_arrivals").alias("share_made_up"),
        col("n").alias("n_complete"),
        "intercept",
        "slope",
        "slope_se",
        "pearson_r",
        "r_squared",
    )


def arrival_by_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay and its 95% confidence interval for each departure delay value."""
    flights = read_table(spark, data_dir, "flights").where(
        all_not_null("dep_delay", "arr_delay")
    )
    n, mean = count("*"), avg("arr_delay")
    margin = CONFIDENCE_Z_SCORE * stddev_samp("arr_delay") / sqrt(n)
    return flights.groupBy("dep_delay").agg(
        n.alias("n"),
        mean.alias("mean_arr_delay"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def speed_when_late(
    spark: SparkSession, data_dir: str, *, minutes: str = "air_time"
) -> DataFrame:
    """Test whether aircraft fly faster after a late departure; ``t_stat`` is negative if they do.

    ``minutes`` is the duration column used to compute speed, such as ``crs_elapsed_time`` for scheduled speed.
    """
    speeds = read_table(spark, data_dir, "flights").select(
        is_late(col("dep_delay")).alias("late"),
        speed_mph(col("distance"), col(minutes)).alias("speed"),
    )
    return pairwise_t_tests(speeds, "speed", "late", levels=(False, True)).select(
        col("n_a").alias("n_on_time"),
        col("n_b").alias("n_late"),
        col("mean_a").alias("mean_speed_on_time"),
        col("mean_b").alias("mean_speed_late"),
        "t_stat",
        "p_value",
        col("significant").alias("speeds_differ"),
    )
