"""Look up daily weather by city in the wide-format weather table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    min_by,
    posexplode,
    transform,
)

from airside.functions.constants import typed_literal
from airside.functions.operations import weather_code
from airside.functions.places import city_slug, fold_case, state_code
from airside.operators.joins import Lookup
from airside.session import run_concurrently
from airside.sources.schemas import WEATHER_DAYS

ENDPOINT_CITY_COLUMNS = {"org": "origin_city_name", "dest": "dest_city_name"}


def city_columns(weather_df: DataFrame) -> list[str]:
    """Return the city column names in schema order."""
    return [name for name in weather_df.columns if name not in WEATHER_DAYS.names]


def _deduplicate_by_date(weather_df: DataFrame) -> DataFrame:
    """Keep the first downloaded row per date, with its city values packed into ``cells`` in column order."""
    cells = array(*[f"`{name}`" for name in city_columns(weather_df)]).cast(
        "array<string>"
    )
    return (
        weather_df.where(isnotnull("obs_date"))
        .groupBy("obs_date")
        .agg(min_by(cells, "row_no").alias("cells"))
    )


def sheet_to_long(weather_df: DataFrame) -> DataFrame:
    """Unpivot to one row per date and city column and add the weather code. Rows with null conditions are kept."""
    column_names = typed_literal(city_columns(weather_df), "array<string>")
    return (
        _deduplicate_by_date(weather_df)
        .select("obs_date", posexplode("cells").alias("city_ord", "conditions"))
        .select(
            "obs_date",
            column_names[col("city_ord")].alias("city_column"),
            "city_ord",
            "conditions",
        )
        .withColumn("weather_code", weather_code(col("conditions")))
    )


def _city_column_index(city_name: Column, cities: Sequence[str]) -> Column:
    """Return a city's 0-based column index, falling back to its state's first column, or null if neither exists."""
    index_by_city, index_by_state = {}, {}
    for index, name in enumerate(cities):
        index_by_city[name] = index
        if "_" in name:
            index_by_state.setdefault(name.rpartition("_")[2], index)
    return coalesce(
        typed_literal(index_by_city, "map<string, int>")[city_slug(city_name)],
        typed_literal(index_by_state, "map<string, int>")[
            fold_case(state_code(city_name))
        ],
    )


def join_weather(
    flights: DataFrame,
    weather_df: DataFrame,
    endpoints: Mapping[str, str] = ENDPOINT_CITY_COLUMNS,
) -> DataFrame:
    """Add ``city_column_<endpoint>`` and ``weather_code_<endpoint>`` for the flight date, keeping every flight.

    ``endpoints`` maps each suffix to a column of city names. A city without a weather column falls back to its
    state's first column. Each distinct name is resolved once rather than once per flight. A day's codes are
    packed into one array, so a single join on date covers all endpoints.
    """
    cities = city_columns(weather_df)
    city_names_df = flights.select(
        explode(array(*endpoints.values())).alias("_city")
    ).distinct()
    city_indices_df = city_names_df.withColumn(
        "_place", _city_column_index(col("_city"), cities)
    )
    codes_df = (
        _deduplicate_by_date(weather_df)
        .select("obs_date", transform("cells", weather_code))
        .toDF("fl_date", "_codes")
    )
    city_lookup, date_lookup = run_concurrently(
        flights.sparkSession,
        [
            partial(Lookup.of, city_indices_df, ["_city"]),
            partial(Lookup.of, codes_df, ["fl_date"]),
        ],
    )

    matched_column = get(typed_literal(cities, "array<string>"), "_place")
    code = get("_codes", "_place")
    result_df = date_lookup.attach(flights, spread_by="flight_id")
    for endpoint, city_name_col in endpoints.items():
        joined_df = city_lookup.attach(
            result_df.withColumn("_city", col(city_name_col)), spread_by="flight_id"
        )
        result_df = joined_df.withColumns(
            {
                f"city_column_{endpoint}": matched_column,
                f"weather_code_{endpoint}": code,
            }
        ).drop("_city", "_place")
    return result_df.drop("_codes")
