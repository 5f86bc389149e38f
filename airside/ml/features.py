"""Feature tables for the three prediction tasks: cancellation, delay cause and arrival delay.

Encoders are fitted once on historical data to learn category codes and fill values. Their input is
historical or scheduled flights already enriched with scheduled hours and rolling features.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, when

from airside.functions.clock import date_parts
from airside.functions.nulls import all_not_null
from airside.functions.operations import CAUSE_LABELS, DELAY_TYPES, dominant_cause
from airside.functions.places import (
    CENSUS_DIVISIONS,
    NO_DIVISION,
    census_division,
    state_code,
)
from airside.ml.scaling import Scaler
from airside.operators.encoding import CategoryCodes, one_hot_encode
from airside.operators.outliers import fit_delay_rule
from airside.operators.rolling import (
    ROLLING_FEATURES,
    TAXI_IN,
    compute_daily_history,
    materialize_daily_history,
    with_features_as_of,
    with_rolling_features,
)
from airside.operators.weather import join_weather
from airside.session import run_concurrently
from airside.sources.workspace import materialize

CLASSIFIER_FEATURES = (
    "year",
    "month",
    "day",
    "origin_airport_id",
    "dep_hr",
    "arr_hr",
    "carrier",
    "crs_elapsed_time",
    "distance",
    "dest_airport_id",
    *ROLLING_FEATURES,
)
WEATHER_FEATURES = ("weather_code_org", "weather_code_dest")

REGION_INDICATORS = {
    **{
        "reg_" + re.sub("(?=[A-Z])", "_", division).lower(): division
        for division in CENSUS_DIVISIONS
    },
    "reg_na": NO_DIVISION,
}
CAUSE_INDICATORS = {f"d_type_{label}": label for label in DELAY_TYPES}
DELAY_FEATURES = ("cancelled", *ROLLING_FEATURES, *REGION_INDICATORS, *CAUSE_INDICATORS)

# Columns that must be non-null for a flight to be used in classifier training.
REQUIRED_COLUMNS = (
    "fl_date",
    "op_unique_carrier",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
    "crs_arr_time",
    "distance",
)
# All columns that the encoders read from an enriched historical flight.
ENCODER_INPUTS = (
    "flight_id",
    *REQUIRED_COLUMNS,
    "crs_elapsed_time",
    "origin_city_name",
    "dep_hr",
    "arr_hr",
    *ROLLING_FEATURES,
    "cancelled",
    "arr_delay",
    *CAUSE_LABELS,
)


def _mean(flights: DataFrame, column: str) -> float | None:
    return flights.agg(avg(column)).first()[0]


@dataclass(frozen=True)
class ClassifierEncoder:
    """Encodes enriched flights as the 24 features used by both classifiers. ``fill`` replaces null rolling features."""

    carriers: CategoryCodes
    mean_elapsed_time: float
    fill: float = 0.0

    @classmethod
    def fit(cls, flights: DataFrame, fill: float = 0.0) -> "ClassifierEncoder":
        return cls(
            CategoryCodes.fit(flights, "op_unique_carrier"),
            _mean(flights, "crs_elapsed_time") or 0.0,
            fill,
        )

    def encode(self, enriched_df: DataFrame) -> DataFrame:
        """Add date parts and the carrier code, fill null rolling features and impute null durations with the mean."""
        encoded_df = self.carriers.encode(
            enriched_df, "carrier", spread_by="flight_id"
        ).withColumns(date_parts())
        fill_values = {
            "crs_elapsed_time": self.mean_elapsed_time,
            **dict.fromkeys(ROLLING_FEATURES, self.fill),
        }
        return encoded_df.withColumns(
            {
                name: expr(f"coalesce({name}, {fill!r}D)")
                for name, fill in fill_values.items()
            }
        )

    def cancellation_table(
        self, enriched_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return features, ``keep`` columns and the ``cancelled`` label for flights with all required values."""
        examples = enriched_df.where(col("cancelled").isin(0, 1)).where(
            all_not_null(*REQUIRED_COLUMNS)
        )
        return self.encode(examples).select(
            "flight_id", *CLASSIFIER_FEATURES, *keep, "cancelled"
        )

    def cause_table(
        self, enriched_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return features, ``keep`` columns and the ``delay_type`` label for flights with all required values."""
        examples = enriched_df.where(
            all_not_null(*REQUIRED_COLUMNS, "crs_elapsed_time")
        )
        label = dominant_cause().alias("delay_type")
        return self.encode(examples).select(
            "flight_id", *CLASSIFIER_FEATURES, *keep, label
        )


@dataclass(frozen=True)
class DelayEncoder:
    """Encodes enriched flights as the 31 features used by the arrival-delay regressors."""

    mean_taxi_in: float | None

    @classmethod
    def fit(cls, flights: DataFrame) -> "DelayEncoder":
        return cls(_mean(flights, "taxi_in"))

    def encode(self, enriched_df: DataFrame, cause: Column) -> DataFrame:
        """One-hot encode the origin region and ``cause``, and fill null taxi-in features."""
        categories = {
            "_region": census_division(state_code(col("origin_city_name"))),
            "_cause": cause,
        }
        features = one_hot_encode("_region", REGION_INDICATORS) | one_hot_encode(
            "_cause", CAUSE_INDICATORS
        )
        return (
            self._fill_taxi_in(enriched_df)
            .withColumns(categories)
            .withColumns(features)
            .drop(*categories)
        )

    def examples(self, enriched_df: DataFrame) -> DataFrame:
        """Fill null taxi-in features, then drop flights with a null arrival delay or feature."""
        return self._fill_taxi_in(enriched_df).where(
            all_not_null("arr_delay", "cancelled", *ROLLING_FEATURES)
        )

    def delay_table(self, enriched_df: DataFrame) -> DataFrame:
        """Return each example's features, including its actual delay cause, and the ``arr_delay`` label."""
        return self.encode(self.examples(enriched_df), dominant_cause()).select(
            "flight_id", *DELAY_FEATURES, "arr_delay"
        )

    def _fill_taxi_in(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.mean_taxi_in is None
            else df.fillna(self.mean_taxi_in, TAXI_IN.features)
        )


def _add_rolling_and_fit_encoder[E](
    flights: DataFrame, encoder_cls: type[E], weather_sheet: DataFrame | None = None
) -> tuple[DataFrame, E]:
    def enrich_flights() -> DataFrame:
        df = flights if weather_sheet is None else join_weather(flights, weather_sheet)
        return with_rolling_features(df, history=compute_daily_history(flights))

    enriched_df, encoder = run_concurrently(
        flights.sparkSession, [enrich_flights, partial(encoder_cls.fit, flights)]
    )
    return enriched_df, encoder


def cancellation_examples(
    flights: DataFrame, weather_sheet: DataFrame | None = None
) -> DataFrame:
    """Build the cancellation training table, with origin and destination weather if ``weather_sheet`` is given."""
    enriched_df, encoder = _add_rolling_and_fit_encoder(
        flights, ClassifierEncoder, weather_sheet
    )
    return encoder.cancellation_table(
        enriched_df, keep=() if weather_sheet is None else WEATHER_FEATURES
    )


def cause_examples(
    flights: DataFrame, weather_sheet: DataFrame | None = None
) -> DataFrame:
    """Build the delay-cause training table, with origin and destination weather if ``weather_sheet`` is given."""
    enriched_df, encoder = _add_rolling_and_fit_encoder(
        flights, ClassifierEncoder, weather_sheet
    )
    return encoder.cause_table(
        enriched_df, keep=() if weather_sheet is None else WEATHER_FEATURES
    )


def delay_examples(flights: DataFrame) -> DataFrame:
    """Build the arrival-delay training table."""
    enriched_df, encoder = _add_rolling_and_fit_encoder(flights, DelayEncoder)
    return encoder.delay_table(enriched_df)


def typical_delay_examples(flights: DataFrame) -> DataFrame:
    """Return :func:`delay_examples` without arrival-delay outliers, using a rule fitted on all flights."""
    examples, outlier_rule = run_concurrently(
        flights.sparkSession,
        [partial(delay_examples, flights), partial(fit_delay_rule, flights)],
    )
    return examples.where(outlier_rule.keeps(col("arr_delay")))


@dataclass(frozen=True)
class FeatureSpace:
    """Historical and scheduled flights encoded as the same 24 features, with a scaler fitted on the history.

    ``history`` includes ``cancelled`` and, for flights that qualify as delay-cause examples, ``delay_type``.
    """

    history: DataFrame
    scoring: DataFrame
    scaler: Scaler

    @classmethod
    def of(cls, flights: DataFrame, schedule: DataFrame) -> "FeatureSpace":
        spark = flights.sparkSession
        valid_schedule = schedule.where(all_not_null(*REQUIRED_COLUMNS))

        def enrich_inputs() -> list[DataFrame]:
            daily_history = materialize_daily_history(flights)
            steps = (
                partial(with_rolling_features, flights),
                partial(with_features_as_of, valid_schedule),
            )
            return run_concurrently(
                spark, [partial(step, history=daily_history) for step in steps]
            )

        (enriched_flights, enriched_schedule), encoder = run_concurrently(
            spark, [enrich_inputs, partial(ClassifierEncoder.fit, flights)]
        )
        cause = when(isnotnull("crs_elapsed_time"), dominant_cause())
        history = materialize(
            encoder.cancellation_table(
                enriched_flights.withColumn("delay_type", cause), keep=["delay_type"]
            )
        )
        scoring = encoder.encode(enriched_schedule).select(
            "flight_id", *CLASSIFIER_FEATURES
        )
        return cls(
            history,
            scoring.where(lit(not history.isEmpty())),
            Scaler.fit(history, CLASSIFIER_FEATURES),
        )
