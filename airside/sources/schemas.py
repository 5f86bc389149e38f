"""Schema definitions for the airline tables. Times of day are local ``hhmm`` integers."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# One row per reported flight.
FLIGHTS = _build_schema(
    flight_id=BIGINT,
    fl_date=DATE,
    mkt_unique_carrier=STRING,
    branded_code_share=STRING,
    mkt_carrier=STRING,
    mkt_carrier_fl_num=INT,
    op_unique_carrier=STRING,
    tail_num=STRING,
    op_carrier_fl_num=INT,
    origin_airport_id=BIGINT,
    origin=STRING,
    origin_city_name=STRING,
    dest_airport_id=BIGINT,
    dest=STRING,
    dest_city_name=STRING,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    taxi_out=DOUBLE,
    wheels_off=INT,
    wheels_on=INT,
    taxi_in=DOUBLE,
    crs_arr_time=INT,
    arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=INT,
    cancellation_code=STRING,
    diverted=INT,
    dup=STRING,
    crs_elapsed_time=DOUBLE,
    actual_elapsed_time=DOUBLE,
    air_time=DOUBLE,
    flights=INT,
    distance=DOUBLE,
    carrier_delay=DOUBLE,
    weather_delay=DOUBLE,
    nas_delay=DOUBLE,
    security_delay=DOUBLE,
    late_aircraft_delay=DOUBLE,
    first_dep_time=INT,
    total_add_gtime=DOUBLE,
    longest_add_gtime=DOUBLE,
)

# Flight columns that are available before departure.
SCHEDULE = select_fields(
    FLIGHTS,
    "flight_id",
    "fl_date",
    "mkt_unique_carrier",
    "branded_code_share",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "origin_airport_id",
    "origin",
    "origin_city_name",
    "dest_airport_id",
    "dest",
    "dest_city_name",
    "crs_dep_time",
    "crs_arr_time",
    "dup",
    "crs_elapsed_time",
    "flights",
    "distance",
)

# Monthly totals by carrier, non-stop segment, aircraft type and service class.
PASSENGERS = _build_schema(
    departures_scheduled=DOUBLE,
    departures_performed=DOUBLE,
    payload=DOUBLE,
    seats=DOUBLE,
    passengers=DOUBLE,
    freight=DOUBLE,
    mail=DOUBLE,
    distance=DOUBLE,
    ramp_to_ramp=DOUBLE,
    air_time=DOUBLE,
    unique_carrier=STRING,
    airline_id=BIGINT,
    unique_carrier_name=STRING,
    region=STRING,
    carrier=STRING,
    carrier_name=STRING,
    carrier_group=INT,
    carrier_group_new=INT,
    origin_airport_id=BIGINT,
    origin_city_market_id=BIGINT,
    origin=STRING,
    origin_city_name=STRING,
    origin_country=STRING,
    origin_country_name=STRING,
    dest_airport_id=BIGINT,
    dest_city_market_id=BIGINT,
    dest=STRING,
    dest_city_name=STRING,
    dest_country=STRING,
    dest_country_name=STRING,
    aircraft_group=INT,
    aircraft_type=INT,
    aircraft_config=INT,
    month=INT,
    year=INT,
    distance_group=INT,
).add("class", STRING)

# Monthly fuel reports by carrier, in gallons and dollars.
FUEL_CONSUMPTION = _build_schema(
    month=INT,
    airline_id=BIGINT,
    unique_carrier=STRING,
    carrier=STRING,
    carrier_name=STRING,
    carrier_group_new=INT,
    sdomt_gallons=DOUBLE,
    satl_gallons=DOUBLE,
    spac_gallons=DOUBLE,
    slat_gallons=DOUBLE,
    sint_gallons=DOUBLE,
    ts_gallons=DOUBLE,
    tdomt_gallons=DOUBLE,
    tint_gallons=DOUBLE,
    total_gallons=DOUBLE,
    sdomt_cost=DOUBLE,
    satl_cost=DOUBLE,
    spac_cost=DOUBLE,
    slat_cost=DOUBLE,
    sint_cost=DOUBLE,
    ts_cost=DOUBLE,
    tdomt_cost=DOUBLE,
    tint_cost=DOUBLE,
    total_cost=DOUBLE,
    year=INT,
)

# Leading columns of the weather sheet, followed by one string column per city.
WEATHER_DAYS = _build_schema(row_no=BIGINT, obs_date=DATE)


def weather_sheet_schema(columns: Iterable[str | None]) -> StructType:
    """Build the weather sheet schema from its column names, ignoring any unnamed index column."""
    city_cols = [
        name
        for name in columns
        if name and name not in ("Unnamed: 0", *WEATHER_DAYS.names)
    ]
    return StructType(
        [*WEATHER_DAYS, *_build_schema(**dict.fromkeys(city_cols, STRING))]
    )


AIRPORT_LOOKUP = _build_schema(airport=BIGINT, city=STRING)

# Raw CSV extracts, with one row per line of each file.
EXTRACT_LINES = _build_schema(
    line_id=BIGINT, file_name=STRING, line_no=INT, line_text=STRING
)

TABLES = {
    "flights": FLIGHTS,
    "flights_test": SCHEDULE,
    "passengers": PASSENGERS,
    "fuel_consumption": FUEL_CONSUMPTION,
    "airport_lookup": AIRPORT_LOOKUP,
    "flight_extract_lines": EXTRACT_LINES,
}
