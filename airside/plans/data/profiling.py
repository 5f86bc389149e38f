"""Data profiling and outlier filtering jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from airside.functions.aggregates import percent
from airside.functions.nulls import all_not_null
from airside.functions.operations import dominant_cause
from airside.operators import correlation, profile
from airside.operators.outliers import (
    Z_SCORE_THRESHOLD,
    drop_delay_outliers,
    drop_iqr_outliers,
)
from airside.operators.reshape import explode_variants, union_all
from airside.sources import schemas
from airside.sources.tables import SQL_TABLES, read_table

MEASURES = tuple(
    field.name for field in schemas.FLIGHTS if field.dataType == schemas.DOUBLE
)
COUNTED_COLUMNS = (
    "fl_date",
    "op_unique_carrier",
    "tail_num",
    "origin_airport_id",
    "origin",
    "origin_city_name",
    "dest_airport_id",
    "dest",
    "dest_city_name",
)
MODELLING_COLUMNS = (
    "dep_time",
    "crs_dep_time",
    "crs_arr_time",
    "origin_airport_id",
    "dest_airport_id",
    "taxi_out",
    "taxi_in",
    "dep_delay",
    "arr_delay",
    "distance",
    "air_time",
    "crs_elapsed_time",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "cancelled",
)

# Bounds the quantile sketch's rank error at 0.1% of a group's row count.
QUANTILE_ACCURACY = 1000
# A theta sketch with 2^14 entries is exact up to that cardinality; above it, the relative standard error is 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for every column of the four source tables."""
    return union_all(
        profile.null_counts(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in SQL_TABLES
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every flight measure."""
    return profile.describe(read_table(spark, data_dir, "flights"), MEASURES)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates, carriers, aircraft, airports and cities in the flights table."""
    return profile.count_distinct_values(
        read_table(spark, data_dir, "flights"), COUNTED_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric flight columns, using pairwise-complete observations."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "flights"), MODELLING_COLUMNS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and percentages for the two prediction targets: cancellation and delay cause."""
    targets = read_table(spark, data_dir, "flights").select(
        "cancelled", dominant_cause().alias("delay_type")
    )
    return (
        targets.unpivot([], targets.columns, "target", "class_value")
        .where(isnotnull("class_value"))
        .groupBy("target", "class_value")
        .agg(count("*").alias("n_flights"))
        .withColumn(
            "pct",
            percent(
                col("n_flights"), F.sum("n_flights").over(Window.partitionBy("target"))
            ),
        )
    )


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport and carrier keys that appear in either flights or passengers, but not both."""

    def read_join_keys(table: str, carrier_col: str) -> DataFrame:
        key_kinds = {
            "origin_airport_id": "airport",
            "dest_airport_id": "airport",
            carrier_col: "carrier",
        }
        exploded_keys = explode_variants(
            {"key_kind": lit(kind), "key_value": col(column).cast("string")}
            for column, kind in key_kinds.items()
        )
        return read_table(spark, data_dir, table).select(exploded_keys).dropna()

    return profile.symmetric_difference(
        flights=read_join_keys("flights", "op_unique_carrier"),
        passengers=read_join_keys("passengers", "unique_carrier"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay quartiles per origin airport, using one quantile sketch per airport."""
    delays = read_table(spark, data_dir, "flights").where(
        all_not_null("origin_airport_id", "arr_delay")
    )
    quartiles = percentile_approx("arr_delay", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return delays.groupBy("origin_airport_id").agg(
        count("*").alias("n"),
        *[
            quartiles[i].alias(name)
            for i, name in enumerate(("q1", "median_delay", "q3"))
        ],
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of aircraft and destinations per origin airport and year."""
    flights = read_table(spark, data_dir, "flights").where(
        all_not_null("origin_airport_id", "fl_date")
    )
    # Hash tail numbers because theta sketches ignore empty strings.
    sketch_inputs = {
        "n_aircraft": when(isnotnull("tail_num"), xxhash64("tail_num")),
        "n_destinations": col("dest_airport_id"),
    }
    return flights.groupBy("origin_airport_id", year("fl_date").alias("year")).agg(
        count("*").alias("n_flights"),
        *[
            theta_sketch_estimate(theta_sketch_agg(expr, SKETCH_LG_NOM_ENTRIES)).alias(
                name
            )
            for name, expr in sketch_inputs.items()
        ],
    )


def zscore_outlier_filter(
    spark: SparkSession, data_dir: str, *, limit: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Remove arrival delay outliers by z-score before training, treating cancelled and diverted flights as on time."""
    filtered_df = drop_delay_outliers(read_table(spark, data_dir, "flights"), limit)
    return filtered_df.select("flight_id", "arr_delay", "z_score")


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the flights whose arrival delay lies within 1.5 interquartile ranges of the quartiles."""
    return drop_iqr_outliers(
        read_table(spark, data_dir, "flights").select("flight_id", "arr_delay"),
        "arr_delay",
    )
