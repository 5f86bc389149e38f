"""Lagged rolling statistics of daily mean delays and taxi times.

Flights are first aggregated to one row per key and day. A window therefore holds at most one row per
calendar day, however many flights its airport or carrier has.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    floor,
    get,
    isnull,
    last,
    lit,
    pmod,
    struct,
    unix_date,
)

from airside.functions.clock import scheduled_hours
from airside.functions.nulls import all_not_null
from airside.operators.joins import Lookup, join_lookups
from airside.session import run_concurrently
from airside.sources.workspace import materialize

WINDOW_DAYS = 30
OFFSET_DAYS = 7

# Midnight is hour 24.
_HOURS = 25
_AGGREGATES = {"avg": avg, "min": F.min, "max": F.max}
_DELAY_STATISTICS = (
    ("avg", "dep_delay"),
    ("avg", "arr_delay"),
    ("min", "dep_delay"),
    ("max", "dep_delay"),
    ("min", "arr_delay"),
    ("max", "arr_delay"),
)


@dataclass(frozen=True)
class RollingWindow:
    """A rolling window of ``window`` days that ends ``offset`` days before the flight."""

    window: int = WINDOW_DAYS
    offset: int = OFFSET_DAYS

    def __post_init__(self) -> None:
        if self.window < 1 or self.offset < 0:
            raise ValueError(
                "The window must be at least 1 day and the offset at least 0"
            )

    @property
    def bounds(self) -> tuple[int, int]:
        return -(self.offset + self.window - 1), -self.offset


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns of a daily time series and the statistics to compute over its measures.

    If ``hourly`` is set, the last key is an hour of the day.
    """

    name: str
    subject: str
    keys: tuple[str, ...]
    statistics: tuple[tuple[str, str], ...]
    hourly: bool = False

    @property
    def day_keys(self) -> list[str]:
        return [*self.keys, "fl_date"]

    @property
    def measures(self) -> list[str]:
        return list(dict.fromkeys(measure for _, measure in self.statistics))

    @property
    def features(self) -> list[str]:
        return [
            f"{self.subject}_30d_{statistic}_{measure}"
            for statistic, measure in self.statistics
        ]

    def over(self, window_spec: WindowSpec) -> dict[str, Column]:
        """Map each feature name to its window expression over the daily means."""
        exprs = [
            _AGGREGATES[statistic](f"day_{measure}").over(window_spec)
            for statistic, measure in self.statistics
        ]
        return dict(zip(self.features, exprs))


AIRPORT_DELAYS = SeriesSpec(
    "airport_delays", "airport", ("origin_airport_id",), _DELAY_STATISTICS
)
CARRIER_DELAYS = SeriesSpec(
    "carrier_delays", "carrier", ("op_unique_carrier",), _DELAY_STATISTICS
)
TAXI_OUT = SeriesSpec(
    "taxi_out",
    "airport",
    ("origin_airport_id", "dep_hr"),
    (("avg", "taxi_out"),),
    hourly=True,
)
TAXI_IN = SeriesSpec(
    "taxi_in",
    "airport",
    ("dest_airport_id", "arr_hr"),
    (("avg", "taxi_in"),),
    hourly=True,
)

ALL_SERIES = (AIRPORT_DELAYS, CARRIER_DELAYS, TAXI_OUT, TAXI_IN)
ROLLING_FEATURES = tuple(
    feature for series in ALL_SERIES for feature in series.features
)
DEFAULT_LAG = RollingWindow()


def daily_means(flights: DataFrame, series: SeriesSpec) -> DataFrame:
    """Aggregate batch or streaming flights by key and observed date, with a ``day_<measure>`` mean per measure.

    A date counts as observed if the key has any flight on it, even one with null measures.
    """
    valid_flights = flights.withColumns(scheduled_hours()).where(
        all_not_null(*series.day_keys)
    )
    return valid_flights.groupBy(*series.day_keys).agg(
        *[avg(name).alias(f"day_{name}") for name in series.measures]
    )


def _repartition_by_key(daily_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Repartition by key. Sliding windows are CPU-heavy, so the partition count follows cores, not data size."""
    return daily_df.repartition(
        daily_df.sparkSession.sparkContext.defaultParallelism, *series.keys
    )


def roll_observed_days(
    daily_df: DataFrame, series: SeriesSpec, lag: RollingWindow = DEFAULT_LAG
) -> DataFrame:
    """Add rolling features to daily means, measuring the window and its offset in each key's observed dates."""
    window_spec = (
        Window.partitionBy(*series.keys).orderBy("fl_date").rowsBetween(*lag.bounds)
    )
    return _repartition_by_key(daily_df, series).withColumns(series.over(window_spec))


def roll_calendar_days(
    daily_df: DataFrame, series: SeriesSpec, lag: RollingWindow = DEFAULT_LAG
) -> DataFrame:
    """Add rolling features over a calendar-day window, plus ``n_days``, the number of observed dates in it."""
    window_spec = (
        Window.partitionBy(*series.keys)
        .orderBy(unix_date("fl_date"))
        .rangeBetween(*lag.bounds)
    )
    return _repartition_by_key(daily_df, series).withColumns(
        {"n_days": count("*").over(window_spec).cast("int"), **series.over(window_spec)}
    )


def roll_as_of(
    daily_df: DataFrame,
    target_df: DataFrame,
    series: SeriesSpec,
    lag: RollingWindow = DEFAULT_LAG,
) -> DataFrame:
    """Compute point-in-time features for each key and date in ``target_df``.

    Features cover the key's latest ``lag.window`` observed dates that are at least ``lag.offset`` calendar
    days earlier. The as-of join unions the target dates with the key's history and forward-fills the features.
    """
    key_window = Window.partitionBy(*series.keys)
    trailing_features = series.over(
        key_window.orderBy("fl_date").rowsBetween(1 - lag.window, 0)
    )
    features_df = (
        _repartition_by_key(daily_df, series)
        .withColumns(trailing_features)
        .select(
            *series.keys,
            date_add("fl_date", lag.offset).alias("fl_date"),
            struct(*series.features).alias("known"),
        )
    )
    target_keys_df = target_df.select(*series.day_keys).dropna().distinct()
    fill_window = key_window.orderBy("fl_date", isnull("known")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        features_df.unionByName(target_keys_df, allowMissingColumns=True)
        .withColumn("latest", last("known", ignorenulls=True).over(fill_window))
        .where(isnull("known"))
        .select(*series.day_keys, "latest.*")
    )


def _drop_expired_days(
    daily_df: DataFrame,
    series: SeriesSpec,
    lag: RollingWindow,
    min_target_date: date | None,
) -> DataFrame:
    """Drop days that are too old to be in their key's window as of ``min_target_date``."""
    is_available = date_add("fl_date", lag.offset) <= lit(min_target_date)
    age = count_if(is_available).over(
        Window.partitionBy(*series.keys).orderBy(desc("fl_date"))
    )
    return daily_df.withColumn("age", age).where(col("age") <= lag.window).drop("age")


def _hour_bucket_and_index(series: SeriesSpec) -> tuple[Column, Column]:
    """Return the hour's bucket of size ``_HOURS`` and its index in it. Only invalid times fall outside bucket 0."""
    hour = col(series.keys[-1])
    return floor(hour / _HOURS), pmod(hour, lit(_HOURS))


def _build_feature_lookup(rolled: DataFrame, series: SeriesSpec) -> Lookup:
    """Build a lookup by key and day. Hourly features are packed into daily arrays to stay small enough to broadcast."""
    if not series.hourly:
        return Lookup.of(
            rolled.select(*series.day_keys, *series.features), series.day_keys
        )
    join_keys = [*series.keys[:-1], f"_{series.name}_run", "fl_date"]
    hourly_arrays = [
        array(
            *[
                expr(f"max(if(_place = {index}, {name}, NULL))")
                for index in range(_HOURS)
            ]
        ).alias(name)
        for name in series.features
    ]
    bucketed_df = rolled.withColumns(
        dict(zip([join_keys[-2], "_place"], _hour_bucket_and_index(series)))
    )
    features_at_hour = {
        name: get(name, _hour_bucket_and_index(series)[1]) for name in series.features
    }
    return replace(
        Lookup.of(bucketed_df.groupBy(*join_keys).agg(*hourly_arrays), join_keys),
        picks=features_at_hour,
    )


def _join_features(
    flights: DataFrame, features: Mapping[SeriesSpec, DataFrame]
) -> DataFrame:
    lookups = run_concurrently(
        flights.sparkSession,
        [partial(_build_feature_lookup, df, series) for series, df in features.items()],
    )
    hour_buckets = {
        f"_{series.name}_run": _hour_bucket_and_index(series)[0]
        for series in features
        if series.hourly
    }
    feature_names = [name for series in features for name in series.features]
    return join_lookups(
        flights.withColumns(hour_buckets), lookups, spread_by="flight_id"
    ).select(*flights.columns, *feature_names)


def compute_daily_history(
    flights: DataFrame, series_specs: Sequence[SeriesSpec] = ALL_SERIES
) -> dict[SeriesSpec, DataFrame]:
    """Compute the daily means for each series spec. The rolling features need no other historical data."""
    return {series: daily_means(flights, series) for series in series_specs}


def materialize_daily_history(flights: DataFrame) -> dict[SeriesSpec, DataFrame]:
    """Materialize the result of :func:`compute_daily_history` for reuse."""
    tasks = [
        partial(materialize, daily_df)
        for daily_df in compute_daily_history(flights).values()
    ]
    return dict(zip(ALL_SERIES, run_concurrently(flights.sparkSession, tasks)))


def with_rolling_features(
    flights: DataFrame,
    lag: RollingWindow = DEFAULT_LAG,
    history: Mapping[SeriesSpec, DataFrame] | None = None,
) -> DataFrame:
    """Add scheduled hours and lagged rolling features to historical flights.

    Pass ``history`` to reuse the flights' :func:`compute_daily_history` result or to select a subset of series.
    """
    history = history or compute_daily_history(flights)
    features = {
        series: roll_observed_days(daily_df, series, lag)
        for series, daily_df in history.items()
    }
    return _join_features(flights.withColumns(scheduled_hours()), features)


def with_features_as_of(
    schedule: DataFrame,
    history: Mapping[SeriesSpec, DataFrame],
    lag: RollingWindow = DEFAULT_LAG,
) -> DataFrame:
    """Add scheduled hours and rolling features to future flights, as of ``lag.offset`` days before each flight."""
    schedule = schedule.withColumns(scheduled_hours())
    min_target_date = schedule.agg(F.min("fl_date")).first()[0]
    features = {
        series: roll_as_of(
            _drop_expired_days(daily_df, series, lag, min_target_date),
            schedule,
            series,
            lag,
        )
        for series, daily_df in history.items()
    }
    return _join_features(schedule, features)
