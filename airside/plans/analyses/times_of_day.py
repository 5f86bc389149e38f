"""Traffic and taxi times by time of day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, row_number

from airside.functions.clock import NO_PERIOD, clock_hour, four_hour_period
from airside.functions.nulls import all_not_null
from airside.functions.operations import haul_class
from airside.operators.line_fit import fit_line
from airside.operators.reshape import explode_variants
from airside.sources.tables import read_table


def taxi_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count and mean taxi time per four-hour period, for departures and arrivals."""
    cols_by_direction = {
        "departure": ("dep_time", "taxi_out"),
        "arrival": ("arr_time", "taxi_in"),
    }
    movements = explode_variants(
        {
            "direction": lit(direction),
            "bin_hours": four_hour_period(col(time_col)),
            "taxi": col(taxi_col),
        }
        for direction, (time_col, taxi_col) in cols_by_direction.items()
    )
    return (
        read_table(spark, data_dir, "flights")
        .select("fl_date", movements)
        .groupBy("direction", "bin_hours")
        .agg(count("fl_date").alias("flight_count"), avg("taxi").alias("taxi_mean"))
    )


def taxi_traffic_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mean taxi-out time on departures per four-hour period, for each origin airport."""
    period_stats = (
        read_table(spark, data_dir, "flights")
        .where(all_not_null("origin_airport_id", "fl_date", "taxi_out"))
        .groupBy(
            "origin_airport_id",
            "fl_date",
            four_hour_period(col("dep_time")).alias("period"),
        )
        .agg(count("*").alias("traffic"), avg("taxi_out").alias("taxi_out"))
        .where(col("period") != NO_PERIOD)
    )
    return fit_line(
        period_stats, col("traffic"), col("taxi_out"), ["origin_airport_id"]
    ).select(
        "origin_airport_id",
        col("n").alias("n_periods"),
        col("mean_x").alias("mean_traffic"),
        col("mean_y").alias("mean_taxi_out"),
        "slope",
        "pearson_r",
    )


def haul_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs by hour for short-, medium- and long-haul flights, and flag each class's peak hour.

    Ties are broken by the earliest hour.
    """
    hourly_counts = (
        read_table(spark, data_dir, "flights")
        .where(all_not_null("wheels_off", "air_time"))
        .groupBy(
            haul_class(col("air_time")).alias("haul"),
            clock_hour(col("wheels_off")).alias("take_off_hr"),
        )
        .agg(count("*").alias("n_flights"))
    )
    haul_window = Window.partitionBy("haul")
    return hourly_counts.withColumns(
        {
            "class_flights": F.sum("n_flights").over(haul_window),
            "is_peak": row_number().over(
                haul_window.orderBy(desc("n_flights"), "take_off_hr")
            )
            == 1,
        }
    )
