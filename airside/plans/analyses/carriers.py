"""Compare carriers by delays, monthly totals, cargo share and fuel use."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, month, try_divide, when, year

from airside.functions.aggregates import percent, total
from airside.functions.distributions import SIGNIFICANCE_LEVEL
from airside.functions.nulls import all_not_null
from airside.functions.operations import fuel_intensity, has_plausible_delays
from airside.operators.line_fit import fit_line
from airside.operators.profile import group_stats
from airside.plans.analyses.traffic import FIRST_YEAR
from airside.sources.tables import read_table

CARRIER = "op_unique_carrier"
SUMMED_COLUMNS = (
    "flights",
    "cancelled",
    "diverted",
    "distance",
    "air_time",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "taxi_out",
    "taxi_in",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Carriers that report far less fuel than they burn.
UNDER_REPORTING_CARRIERS = ("YX",)


def _flights_with_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").where(isnotnull(CARRIER))


def carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of each carrier's departure and arrival delays."""
    stats = group_stats(
        _flights_with_carrier(spark, data_dir), [CARRIER], ["dep_delay", "arr_delay"]
    )
    return stats.withColumnsRenamed(
        {name: f"{name}_delay" for name in ("min", "max", "mean")}
    )


def carrier_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flight counts, distance, durations and delays by carrier and month of the year."""
    return (
        _flights_with_carrier(spark, data_dir)
        .where(isnotnull("fl_date"))
        .groupBy(CARRIER, month("fl_date").alias("month"))
        .agg(*[total(name).alias(name) for name in SUMMED_COLUMNS])
    )


def carrier_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay per carrier. A slope below 1 means the carrier makes up time."""
    flights = _flights_with_carrier(spark, data_dir).where(has_plausible_delays())
    fits = fit_line(flights, col("dep_delay"), col("arr_delay"), [CARRIER]).where(
        col("n") > 0
    )
    coefficient_cols = [
        term + suffix
        for term in ("intercept", "slope")
        for suffix in ("", "_se", "_t", "_p")
    ]
    stat_exprs = [
        when(col("n") >= 3, col(name)).alias(name)
        for name in (*coefficient_cols, "r_squared", "f_stat")
    ]
    return fits.select(CARRIER, "n", *stat_exprs)


def cargo_passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's scheduled passenger and cargo departures, as totals and percentages.

    A record is classified as cargo if it has zero seats and zero passengers.
    """
    is_cargo = col("seats").eqNullSafe(0) & col("passengers").eqNullSafe(0)
    pax, cargo = (
        total(when(condition, col("departures_scheduled")))
        for condition in (~is_cargo, is_cargo)
    )
    return (
        read_table(spark, data_dir, "passengers")
        .where(isnotnull("unique_carrier"))
        .groupBy("unique_carrier")
        .agg(
            pax.alias("total_passenger_departures"),
            cargo.alias("total_cargo_departures"),
            (pax + cargo).alias("total_departures"),
            percent(pax, pax + cargo).alias("pax_proba"),
            percent(cargo, pax + cargo).alias("cargo_proba"),
        )
        .where(col("total_departures") != 0)
    )


def carrier_month_fuel(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute each carrier's monthly delay, distance, passengers per flight, fuel use and fuel intensity.

    Each table is aggregated by carrier and month first, so multiple reports for a month do not fan out the join.
    """

    def read_reports(table: str) -> DataFrame:
        reports_df = read_table(spark, data_dir, table).where(col("year") >= first_year)
        return reports_df.withColumnRenamed("unique_carrier", CARRIER)

    join_keys = [CARRIER, "year", "month"]
    monthly_df = (
        _flights_with_carrier(spark, data_dir)
        .where(col("fl_date") >= date(first_year, 1, 1))
        .groupBy(
            CARRIER, year("fl_date").alias("year"), month("fl_date").alias("month")
        )
        .agg(
            avg("arr_delay").alias("arr_delay_mean"),
            total("distance").alias("distance_total"),
        )
    )
    pax_per_flight = avg(try_divide("passengers", "departures_performed")).alias(
        "pax_per_flight"
    )
    gallons = F.sum("total_gallons").alias("total_gallons")
    intensity = fuel_intensity(
        col("total_gallons"), col("distance_total"), col("pax_per_flight")
    )
    return (
        monthly_df.join(
            read_reports("passengers").groupBy(*join_keys).agg(pax_per_flight),
            join_keys,
            "left",
        )
        .join(
            read_reports("fuel_consumption").groupBy(*join_keys).agg(gallons),
            join_keys,
            "left",
        )
        .withColumn("litres_per_pax_per_100km", intensity)
    )


def _valid_fuel_months(
    spark: SparkSession, data_dir: str, excluded_carriers: Sequence[str]
) -> DataFrame:
    """Return months with a mean delay, a fuel intensity and positive fuel use, omitting ``excluded_carriers``."""
    monthly_df = carrier_month_fuel(spark, data_dir).where(
        all_not_null("arr_delay_mean", "litres_per_pax_per_100km")
    )
    return monthly_df.where(
        (col("total_gallons") > 0) & ~col(CARRIER).isin(list(excluded_carriers))
    )


def fuel_vs_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_carriers: Sequence[str] = UNDER_REPORTING_CARRIERS,
) -> DataFrame:
    """Regress fuel intensity on mean arrival delay across carrier-months and test the slope for significance."""
    monthly_df = _valid_fuel_months(spark, data_dir, excluded_carriers)
    return (
        fit_line(monthly_df, col("arr_delay_mean"), col("litres_per_pax_per_100km"))
        .select(
            "n",
            "pearson_r",
            "intercept",
            "slope",
            "slope_se",
            "slope_t",
            "slope_p",
            "r_squared",
        )
        .withColumn("significant", col("slope_p") < SIGNIFICANCE_LEVEL)
    )


def carrier_fuel_vs_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_carriers: Sequence[str] = UNDER_REPORTING_CARRIERS,
) -> DataFrame:
    """Regress monthly fuel intensity on mean arrival delay per carrier, and report the mean of each.

    Fleets differ, so a trend across carriers need not hold within any one of them.
    """
    monthly_df = _valid_fuel_months(spark, data_dir, excluded_carriers)
    return fit_line(
        monthly_df, col("arr_delay_mean"), col("litres_per_pax_per_100km"), [CARRIER]
    ).select(
        CARRIER,
        col("n").alias("n_months"),
        col("mean_x").alias("mean_arr_delay"),
        col("mean_y").alias("mean_litres_per_pax_per_100km"),
        "slope",
        "pearson_r",
    )
