"""Boundary-value tests for column expressions."""

import pytest
from pyspark.sql.functions import col, lit

from airside.functions import clock, distributions, operations, places
from airside.sources.tables import create_small_df
from tests.brute_force import NORMAL


def evaluate(spark, function, data_type, inputs):
    df = create_small_df(spark, [[value] for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            clock.clock_hour,
            "int",
            {5: 0, 100: 1, 959: 9, 2359: 23, 2400: 24, -150: -1, None: None},
        ),
        (
            clock.four_hour_period,
            "int",
            {
                5: "Unavailable",
                100: "Hours: 01-04",
                959: "Hours: 09-12",
                2400: "Hours: 21-24",
                None: "Unavailable",
            },
        ),
        (
            clock.day_part,
            "int",
            {
                159: "late_night",
                200: "morning",
                600: "noon",
                1359: "afternoon",
                1400: "evening",
                2159: "night",
            },
        ),
        (clock.day_part, "int", {2200: "late_night", 2400: "late_night", None: None}),
        (
            operations.haul_class,
            "double",
            {179: "SHORT", 180: "MEDIUM", 360: "MEDIUM", 361: "LONG", None: None},
        ),
        (operations.is_late, "double", {-1: False, 0: False, 0.5: True, None: None}),
        (
            operations.weather_code,
            "string",
            {
                "Rain, Clearing later": 0,
                "Overcast": 1,
                "rain": 1,
                "": 1,
                "Snow, Rain": 2,
                "Snow": 3,
                None: None,
            },
        ),
        (
            places.state_code,
            "string",
            {"Reno, NV": "NV", "reno, nv\t": "v\t", "X": "X", "": "", None: None},
        ),
        (
            places.census_division,
            "string",
            {
                "CA": "pacific",
                "KS": "westNorthCentral",
                "DC": "southAtlantic",
                "PR": "N/A",
                "ca": "N/A",
                None: "N/A",
            },
        ),
        (
            places.city_slug,
            "string",
            {"St. Paul, MN": "st_paul_mn", "Cañada, CA\t": "ca_ada_ca_", None: None},
        ),
    ],
)
def test_expression(spark, function, kind, cases):
    assert evaluate(spark, function, kind, cases) == list(cases.values())


def test_dominant_cause_skips_nulls_and_breaks_ties_by_priority(spark):
    cases = {
        (None, None, None, None, None): (0, 0),
        (0, 0, 0, 0, 0): (0, 0),
        (-5, None, 0, 0, 0): (0, 0),
        (10, 10, 0, 0, 0): (2, 20),
        (0, 7, 7, 7, 7): (1, 28),
        (None, 5, 30, 0, 0): (3, 0),
        (0, 0, 0, 4, 4): (4, 8),
        (0, 0, 0, 0, 1): (5, 1),
    }
    flights_df = create_small_df(
        spark, cases, ", ".join(f"{cause} double" for cause in operations.CAUSE_LABELS)
    )

    labelled_df = flights_df.select(
        operations.dominant_cause(), operations.attributed_minutes()
    )

    assert list(map(tuple, labelled_df.collect())) == list(cases.values())


def test_ratios_return_null_on_division_by_zero(spark):
    def compute_intensity(pax):
        return operations.fuel_intensity(lit(1000.0), lit(1000.0), pax)

    assert evaluate(spark, compute_intensity, "double", [100, 0]) == [
        pytest.approx(2.352146),
        None,
    ]
    assert evaluate(
        spark,
        lambda minutes: operations.speed_mph(lit(250), minutes),
        "double",
        [30, 0],
    ) == [500, None]


def test_normal_quantile_is_accurate_including_extreme_tails(spark):
    probabilities = [1e-15, 1e-11, 1e-6, 0.01, 0.074, 0.076, 0.3, 0.5, 0.9, 0.999999]

    quantiles = evaluate(spark, distributions.normal_quantile, "double", probabilities)

    assert quantiles == pytest.approx(
        [NORMAL.inv_cdf(p) for p in probabilities], rel=1e-14
    )


@pytest.mark.parametrize(
    ("tail", "critical_value", "p"),
    [
        (distributions.normal_two_sided, -1.959964, 0.05),
        (distributions.normal_upper_tail, -2.326348, 0.99),
        (lambda t: distributions.t_two_sided(t, lit(1)), 12.706205, 0.05),
        (lambda t: distributions.t_two_sided(t, lit(10)), -3.169273, 0.01),
        (lambda t: distributions.t_two_sided(t, lit(10**13)), 1.959964, 0.05),
        (lambda t: distributions.t_two_sided(t, lit(5)), 0.0, 1.0),
        (lambda f: distributions.f_upper_tail(f, lit(3), lit(20)), 3.098391, 0.05),
    ],
)
def test_tail_probabilities_match_published_tables(spark, tail, critical_value, p):
    assert evaluate(spark, tail, "double", [critical_value, None]) == [
        pytest.approx(p, rel=1e-5),
        None,
    ]
