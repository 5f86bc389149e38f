"""Flight metrics and labels: haul class, speed, lateness, delay cause, weather and fuel use."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

# Label for each delay cause, in tie-breaking order. 0 means no cause.
CAUSE_LABELS = {
    "nas_delay": 2,
    "late_aircraft_delay": 1,
    "carrier_delay": 3,
    "weather_delay": 4,
    "security_delay": 5,
}
DELAY_TYPES = range(len(CAUSE_LABELS) + 1)

# Weather categories indexed by code, and the keyword-to-code mapping in match priority order.
WEATHER_KINDS = ("clear", "cloudy", "rain", "snow")
WEATHER_KEYWORD_CODES = {"Clear": 0, "Rain": 2, "Snow": 3}
CLOUDY = 1

# Inclusive air time range of a medium-haul flight, in minutes.
MEDIUM_HAUL = (180, 360)

LITRES_PER_GALLON = 3.785411784
KM_PER_MILE = 1.609344


def haul_class(air_time: Column) -> Column:
    """Classify air time in minutes as ``SHORT``, ``MEDIUM`` or ``LONG``, preserving nulls."""
    min_minutes, max_minutes = MEDIUM_HAUL
    return (
        when(air_time < min_minutes, "SHORT")
        .when(air_time <= max_minutes, "MEDIUM")
        .when(air_time > max_minutes, "LONG")
    )


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the speed in mph from airborne or scheduled minutes, or null if ``minutes`` is zero."""
    return try_divide(miles * 60, minutes)


def is_late(delay: Column) -> Column:
    """Return whether a delay is positive, or null if the delay is null."""
    return delay > 0


def has_plausible_delays() -> Column:
    """Return false if the departure delay looks off by a day: over 25 hours, with arrival delay under 500 minutes."""
    is_off_by_day = (col("arr_delay") < 500) & (col("dep_delay") > 1500)
    return ~coalesce(is_off_by_day, lit(False))


def dominant_cause() -> Column:
    """Return the label of the largest positive delay cause, ignoring nulls, or 0 if there is none."""
    max_delay = greatest(*CAUSE_LABELS)
    labels = [
        when(col(cause) == max_delay, label) for cause, label in CAUSE_LABELS.items()
    ]
    return when(max_delay > 0, coalesce(*labels)).otherwise(0)


def attributed_minutes() -> Column:
    """Sum the five delay cause columns, returning 0 if any is null."""
    return coalesce(reduce(add, map(col, CAUSE_LABELS)), lit(0.0))


def weather_code(conditions: Column) -> Column:
    """Encode conditions by the first case-sensitive match in ``WEATHER_KEYWORD_CODES``, defaulting to ``CLOUDY``."""
    matches = [
        when(conditions.contains(keyword), code)
        for keyword, code in WEATHER_KEYWORD_CODES.items()
    ]
    return coalesce(*matches, when(conditions.isNotNull(), CLOUDY))


def fuel_intensity(gallons: Column, miles: Column, pax_per_flight: Column) -> Column:
    """Return litres of fuel per 100 passenger-km, or null if a divisor is zero."""
    return try_divide(
        try_divide(gallons * LITRES_PER_GALLON, miles * KM_PER_MILE / 100),
        pax_per_flight,
    )
