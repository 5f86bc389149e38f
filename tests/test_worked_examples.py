"""Tests for jobs against hand-calculated results, covering ties, null keys and boundary values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from airside.operators.distribution_tests import kolmogorov_upper_tail
from airside.plans.analyses import carriers, delays, distribution, times_of_day, weather
from tests.support import collect_sorted_rows

DAY = date(2019, 1, 1)
DOMESTIC = {"origin_country": "US", "dest_country": "US", "year": 2019}


def make_rows(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(actual_df, *expected: tuple) -> None:
    assert collect_sorted_rows(actual_df) == [pytest.approx(row) for row in expected]


def test_monthly_delay_aggregates_days_across_years_and_breaks_ties_by_earliest_month(
    spark, data_folder
):
    flights = make_rows(
        "fl_date arr_delay weather_delay",
        *[
            (DAY, 0, None),
            (DAY, 0, None),
            (DAY, 6, 4),
            (date(2019, 1, 2), 4, None),
            (date(2018, 1, 9), 24, 2),
        ],
        *[(date(2019, 2, 1), 10, 5), (date(2019, 3, 1), None, None), (None, 999, 999)],
    )

    assert_rows(
        delays.monthly_delay(spark, data_folder(flights=flights)),
        (1, 3, 10, 4, 3, 3, 1, 2, 2, 2),
        (2, 1, 10, 10, 5, 5, 2, 1, 1, 1),
        (3, 1, None, None, None, None, 3, 3, 3, 3),
    )


def test_time_of_day_buckets_start_at_0100_and_include_2400(spark, data_folder):
    flights = make_rows(
        "fl_date dep_time taxi_out arr_time taxi_in",
        *[
            (DAY, 59, 1, 2400, 7),
            (DAY, 100, 2, 2100, None),
            (None, 459, 4, 2500, None),
            (DAY, 500, None, None, None),
        ],
    )

    assert_rows(
        times_of_day.taxi_by_time(spark, data_folder(flights=flights)),
        ("arrival", "Hours: 21-24", 2, 7),
        ("arrival", "Unavailable", 1, None),
        ("departure", "Hours: 01-04", 1, 3),
        ("departure", "Hours: 05-08", 1, None),
        ("departure", "Unavailable", 1, 1),
    )


def test_delay_propagation_drops_only_implausible_rows(spark, data_folder):
    complete_rows = make_rows(
        "dep_delay arr_delay",
        (0, 0),
        (10, 5),
        (20, 40),
        (1501, 499),
        fl_date=DAY,
        mkt_carrier_fl_num=1,
    )
    null_date_rows = make_rows(
        "dep_delay arr_delay", (1500, 499), (1501, 500), (None, 3), (1501, None)
    )

    assert_rows(
        delays.delay_propagation(
            spark, data_folder(flights=complete_rows + null_date_rows)
        ),
        (
            5,
            4,
            3,
            0.8,
            0.6,
            3,
            -5,
            2,
            math.sqrt(150 / 200),
            math.sqrt(800 / 950),
            800 / 950,
        ),
    )


def test_medium_haul_bounds_are_inclusive_and_peak_ties_resolve_to_earliest_hour(
    spark, data_folder
):
    flight_times = (
        (179, 5),
        (180, 2400),
        (360, 930),
        (361, 1),
        (400, 100),
        (400, 159),
        (None, 5),
        (9, None),
    )
    flights = make_rows("air_time wheels_off", *flight_times)

    assert collect_sorted_rows(
        times_of_day.haul_peak_hour(spark, data_folder(flights=flights))
    ) == [
        *[("LONG", 0, 1, 3, False), ("LONG", 1, 2, 3, True)],
        *[("MEDIUM", 9, 1, 2, True), ("MEDIUM", 24, 1, 2, False)],
        ("SHORT", 0, 1, 1, True),
    ]


def test_fuel_per_passenger_requires_flight_passenger_and_fuel_data(spark, data_folder):
    january = {"year": 2019, "month": 1}
    flight_values = ("A", 4, 300), ("A", None, 200), ("B", None, None), (None, 1, 1)
    passenger_values = (100, 1), (600, 2), (7, 0), (None, 1)
    flights = make_rows(
        "op_unique_carrier arr_delay distance", *flight_values, fl_date=DAY
    )
    data_dir = data_folder(
        flights=flights
        + make_rows("op_unique_carrier fl_date", ("A", date(2017, 12, 31))),
        passengers=make_rows(
            "passengers departures_performed",
            *passenger_values,
            unique_carrier="A",
            **january,
        ),
        fuel_consumption=make_rows(
            "unique_carrier total_gallons",
            ("A", 500),
            ("A", 500),
            ("a", 9),
            ("B", 9),
            **january,
        ),
    )

    assert_rows(
        carriers.carrier_month_fuel(spark, data_dir),
        ("A", 2019, 1, 4, 500, 200, 1000, 3785.411784 / 8.04672 / 200),
        ("B", 2019, 1, None, 0, None, 9, None),
    )


def test_only_rows_with_zero_seats_and_zero_passengers_are_cargo(spark, data_folder):
    passengers = make_rows(
        "unique_carrier seats passengers departures_scheduled",
        *[
            ("A", 0, 0, 1),
            ("A", 0, None, 1),
            ("A", 9, 0, 2),
            ("B", 0, 0, 5),
            ("C", 9, 9, None),
            (None, 9, 9, 9),
        ],
    )

    mix_df = carriers.cargo_passenger_mix(spark, data_folder(passengers=passengers))

    assert_rows(mix_df, ("A", 3, 1, 4, 75, 25), ("B", 0, 5, 5, 0, 100))


def write_flights_with_weather(
    data_folder, *days: tuple[date, str, list[float | None]]
) -> str:
    """Write flight and weather tables for one origin city from (date, weather, arrival delays) tuples."""
    flights = [
        (day, delay) for day, _, arrival_delays in days for delay in arrival_delays
    ]
    return data_folder(
        flights=make_rows("fl_date arr_delay", *flights, origin_city_name="Reno, NV"),
        weather=make_rows("obs_date reno_nv", *[day[:2] for day in days]),
    )


def test_weather_month_pivot_excludes_delays_on_quartile_boundaries(spark, data_folder):
    clear_days = (DAY, "Clear", [-9, -5, -3]), (date(2019, 2, 1), "Clear", [7, 8])
    data_dir = write_flights_with_weather(
        data_folder, *clear_days, (date(2018, 1, 5), "Snow", [0, 10, 20, 30, None])
    )

    assert collect_sorted_rows(weather.weather_month_pivot(spark, data_dir)) == [
        (1, -3, 0, 0, 30),
        (2, 0, 0, 0, 0),
    ]


def test_ks_test_reports_first_location_of_max_cdf_difference(
    spark, setting, data_folder
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    same_distribution_days = (DAY, "Clear", [2, 4, 6]), (
        date(2019, 1, 2),
        "Rain",
        [2, 4, 6] * 2,
    )
    days = *same_distribution_days, (date(2019, 1, 3), "Snow", [1, 4, 7, None])

    result_df = weather.weather_distribution_tests(
        spark, write_flights_with_weather(data_folder, *days)
    )

    assert_rows(
        result_df,
        (0, 2, 3, 6, 0, 2, 1, False),
        (0, 3, 3, 3, 1 / 3, 1, 0.996255, False),
        (2, 3, 6, 3, 1 / 3, 1, 0.979363, False),
    )


@pytest.mark.parametrize("x", [0.2, 0.6, 0.999, 1.0, 1.358, 3.0])
def test_kolmogorov_upper_tail_matches_series_expansion(spark, x):
    expected = 2 * sum(
        (-1) ** (j - 1) * math.exp(-2 * (j * x) ** 2) for j in range(1, 200)
    )

    assert spark.range(1).select(kolmogorov_upper_tail(lit(x))).first()[
        0
    ] == pytest.approx(expected, rel=1e-12)


def test_delay_density_matches_gaussian_kde_for_two_values(spark, data_folder):
    bandwidth = math.sqrt(2) * 2**-0.2
    endpoint_density = (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )

    curve = collect_sorted_rows(
        distribution.delay_density(
            spark, data_folder(flights=make_rows("arr_delay", (-1,), (1,), (None,)))
        )
    )

    assert curve[0] == pytest.approx(
        (0, -1 - 3 * bandwidth, endpoint_density, bandwidth)
    )
    assert curve[-1] == pytest.approx(
        (199, 1 + 3 * bandwidth, endpoint_density, bandwidth)
    )


@pytest.fixture
def ten_days(data_folder) -> str:
    """Write ten daily flights, plus variants of the last one with missing or edge-case values.

    For the first ten, flight ``n`` departs on January ``1 + n`` and is delayed by ``n`` minutes.
    """
    route = {
        "origin_airport_id": 1,
        "dest_airport_id": 2,
        "origin_city_name": "Reno, NV",
        "op_unique_carrier": "b",
    }
    defaults = route | {
        "crs_dep_time": 2400,
        "crs_arr_time": 2705,
        "distance": 9,
        "crs_elapsed_time": 60,
        "cancelled": 0,
    }
    columns = "flight_id fl_date dep_delay arr_delay taxi_out taxi_in"
    flights = make_rows(
        columns,
        *[(n, date(2019, 1, 1 + n), n, n, 10 + n, 4) for n in range(10)],
        **defaults,
    )
    overrides_by_id = {
        10: {"crs_elapsed_time": None},
        11: {"cancelled": None, "carrier_delay": 20, "nas_delay": 5},
        12: {"crs_arr_time": 205, "taxi_in": 18},
        13: {"distance": None, "op_unique_carrier": "B", "crs_elapsed_time": 190},
    }
    return data_folder(
        flights=flights
        + [
            flights[-1] | overrides | {"flight_id": n}
            for n, overrides in overrides_by_id.items()
        ]
    )
