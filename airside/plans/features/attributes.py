"""Per-flight attributes, labels and categorical encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, weekday

from airside.functions.clock import date_parts, day_part, scheduled_hours
from airside.functions.operations import attributed_minutes, dominant_cause
from airside.functions.places import census_division, state_code
from airside.operators.encoding import CategoryCodes
from airside.operators.reshape import union_all
from airside.sources.tables import read_table
from airside.sources.workspace import materialize


def flight_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's calendar fields (Monday is 0), scheduled hours, state and census division."""
    state = state_code(col("origin_city_name"))
    attributes = {
        **date_parts(),
        "day_of_week": weekday("fl_date"),
        **scheduled_hours(),
        "dep_state": state,
    }
    flights = read_table(spark, data_dir, "flights").withColumns(attributes)
    return flights.select(
        "flight_id", *attributes, census_division(col("dep_state")).alias("region")
    )


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight with its dominant delay cause, and sum the minutes attributed to all causes."""
    return read_table(spark, data_dir, "flights").select(
        "flight_id",
        dominant_cause().alias("delay_type"),
        attributed_minutes().alias("total_delays"),
    )


def day_part_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin flights by scheduled departure time, and add the bin's mean arrival delay to each flight."""
    flights = read_table(spark, data_dir, "flights").withColumn(
        "dep_hr_bin", day_part(col("crs_dep_time"))
    )
    means = flights.groupBy("dep_hr_bin").agg(avg("arr_delay").alias("bin_mean_delay"))
    # Safe to broadcast: there is one row for each of the six time-of-day bins.
    return flights.join(broadcast(means), "dep_hr_bin", "left").select(
        "flight_id", "dep_hr_bin", "bin_mean_delay"
    )


def carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the carriers of historical flights in sorted order, and apply the encoding to scheduled flights.

    All unseen carriers share the next available code.
    """
    carriers = union_all(
        read_table(spark, data_dir, table).select(
            "op_unique_carrier", lit(table == "flights").alias("is_past")
        )
        for table in ("flights", "flights_test")
    )
    counts = materialize(
        carriers.dropna()
        .groupBy("op_unique_carrier")
        .agg(
            count_if("is_past").alias("n_history"),
            count_if(~col("is_past")).alias("n_scoring"),
        )
    )
    encoder = CategoryCodes.fit(counts.where(col("n_history") > 0), "op_unique_carrier")
    return encoder.encode(counts, "carrier", spread_by="op_unique_carrier").select(
        "op_unique_carrier",
        "carrier",
        (col("carrier") + 1).alias("carrier_id"),
        "n_history",
        "n_scoring",
    )
