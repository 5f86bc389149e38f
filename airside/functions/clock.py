"""Hour and time-of-day features derived from local ``hhmm`` times."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, month, when, year

# Traffic periods as inclusive ranges of scheduled hours. All other hours map to LATE_NIGHT.
DAY_PARTS = {
    "morning": (2, 5),
    "noon": (6, 9),
    "afternoon": (10, 13),
    "evening": (14, 17),
    "night": (18, 21),
}
LATE_NIGHT = "late_night"

NO_PERIOD = "Unavailable"


def clock_hour(time: Column) -> Column:
    """Extract the hour from an ``hhmm`` number: 5 maps to hour 0 and 2400 (midnight) to hour 24."""
    return (time / 100).cast("int")


def _bucket_hours(hour: Column, hour_ranges: Mapping[str, tuple[int, int]]) -> Column:
    return coalesce(
        *[when(hour.between(*bounds), label) for label, bounds in hour_ranges.items()]
    )


def four_hour_period(time: Column) -> Column:
    """Bucket a time into ``Hours: 01-04`` through ``Hours: 21-24``, or ``NO_PERIOD`` if null or out of range."""
    hour_ranges = {
        f"Hours: {start:02}-{start + 3:02}": (start, start + 3)
        for start in range(1, 25, 4)
    }
    return coalesce(_bucket_hours(clock_hour(time), hour_ranges), lit(NO_PERIOD))


def day_part(time: Column, parts: Mapping[str, tuple[int, int]] = DAY_PARTS) -> Column:
    """Return the time-of-day label, or null if the time is null."""
    return when(
        time.isNotNull(),
        coalesce(_bucket_hours(clock_hour(time), parts), lit(LATE_NIGHT)),
    )


def scheduled_hours() -> dict[str, Column]:
    """Return the scheduled ``dep_hr`` and ``arr_hr`` expressions for ``withColumns``."""
    return {
        "dep_hr": clock_hour(col("crs_dep_time")),
        "arr_hr": clock_hour(col("crs_arr_time")),
    }


def date_parts() -> dict[str, Column]:
    """Return the flight date's ``year``, ``month`` and ``day`` expressions for ``withColumns``."""
    return {
        "year": year("fl_date"),
        "month": month("fl_date"),
        "day": dayofmonth("fl_date"),
    }
