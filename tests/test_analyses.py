"""Test analyses against reference implementations where SQL cannot express their p-values or normal quantiles."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from airside.plans.analyses import carriers, delays, distribution, weather
from airside.plans.data import profiling
from airside.plans.equivalent_sql import equivalent_sql
from tests import brute_force
from tests.support import collect_sorted_rows, run_duckdb

DAY = date(2019, 1, 1)


def close_to(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-12)


@pytest.fixture(scope="module")
def flights(small_data) -> pd.DataFrame:
    sql = f"FROM flights JOIN ({equivalent_sql('flight_weather')}) USING (flight_id)"
    return run_duckdb(small_data, sql).to_pandas()


@pytest.fixture(scope="module")
def cleaned(flights) -> dict[str, np.ndarray]:
    x = flights.arr_delay.dropna().to_numpy()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    within_fences = (x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))
    return {
        "all": x,
        "zscore": x[abs(x - x.mean()) < 3 * x.std()],
        "iqr": x[within_fences],
    }


@pytest.fixture(scope="module")
def by_weather(flights) -> dict[int, np.ndarray]:
    return {
        code: group.arr_delay.dropna().to_numpy()
        for code, group in flights.groupby("weather_code_org")
    }


def test_delay_distribution(spark, small_data, cleaned):
    rows = distribution.delay_distribution(spark, small_data).collect()

    assert sorted(row.cleaning for row in rows) == sorted(cleaned)
    for row in rows:
        x = cleaned[row.cleaning]
        t = x.mean() / x.std(ddof=1) * len(x) ** 0.5
        skew = brute_force.skewness_score(x)
        kurtosis = brute_force.kurtosis_score(x)
        assert row[1:5] == close_to((len(x), x.mean(), np.median(x), x.std(ddof=1)))
        assert (row.t_stat, row.t_p) == close_to(
            (t, brute_force.t_two_sided(t, len(x) - 1))
        )
        assert (row.skew_z, row.kurtosis_z, row.k_squared) == close_to(
            (skew, kurtosis, skew**2 + kurtosis**2)
        )
        assert (row.normal_p, row.is_normal, row.mean_is_zero) == (
            0,
            False,
            row.t_p >= 0.05,
        )


def test_shapiro_wilk(spark, small_data, cleaned):
    assert collect_sorted_rows(distribution.shapiro_wilk(spark, small_data)) == [
        (
            name,
            len(cleaned[name]),
            close_to(brute_force.shapiro_w(cleaned[name])),
            0,
            False,
        )
        for name in ("iqr", "zscore")
    ]


def test_delay_qq(spark, small_data, cleaned):
    pct = np.arange(1, 100)
    normal = [brute_force.NORMAL.inv_cdf(p) for p in pct / 100]
    sample = np.percentile(cleaned["zscore"], pct)
    fitted = np.polyval(np.polyfit(normal, sample, 1), normal)

    points = collect_sorted_rows(distribution.delay_qq(spark, small_data))

    np.testing.assert_allclose(
        points, np.column_stack([pct, normal, sample, fitted]), atol=1e-9
    )


def test_speed_when_late(spark, small_data, flights):
    valid_pdf = flights.dropna(subset=["dep_delay", "distance", "air_time"]).query(
        "air_time != 0"
    )
    speed = (valid_pdf.distance / valid_pdf.air_time * 60).to_numpy()
    late = (valid_pdf.dep_delay > 0).to_numpy()
    t, p = brute_force.pooled_t(speed[~late], speed[late])

    row = delays.speed_when_late(spark, small_data).first()

    assert row == close_to(
        (
            (~late).sum(),
            late.sum(),
            speed[~late].mean(),
            speed[late].mean(),
            t,
            p,
            p < 0.05,
        )
    )


def test_arrival_by_departure_delay(spark, small_data, flights):
    stats = (
        flights.dropna(subset=["arr_delay"])
        .groupby("dep_delay")
        .arr_delay.agg(["size", "mean", "sem"])
    )
    expected = stats.assign(
        low=stats["mean"] - 1.96 * stats["sem"],
        high=stats["mean"] + 1.96 * stats["sem"],
    )

    curve = np.array(
        collect_sorted_rows(delays.arrival_by_departure_delay(spark, small_data)),
        dtype=float,
    )

    np.testing.assert_allclose(
        curve, expected.drop(columns="sem").reset_index(), atol=1e-9
    )


def test_carrier_delay_recovery(spark, small_data, flights):
    valid_pdf = flights.dropna(subset=["dep_delay", "arr_delay"]).query(
        "not (arr_delay < 500 and dep_delay > 1500)"
    )

    fits = (
        carriers.carrier_delay_recovery(spark, small_data)
        .toPandas()
        .set_index("op_unique_carrier")
        .to_dict("index")
    )

    for carrier, group in valid_pdf.groupby("op_unique_carrier"):
        expected = brute_force.simple_linear_regression(
            group.dep_delay.to_numpy(), group.arr_delay.to_numpy()
        )
        del expected["pearson_r"]
        assert fits.pop(carrier) == close_to(expected)
    assert not fits


@pytest.mark.parametrize("excluded", [["YX"], []])
def test_fuel_vs_delay(spark, small_data, excluded):
    months = (
        run_duckdb(small_data, equivalent_sql("carrier_month_fuel"))
        .to_pandas()
        .dropna()
    )
    months = months[
        (months.total_gallons > 0) & ~months.op_unique_carrier.isin(excluded)
    ]
    expected = brute_force.simple_linear_regression(
        months.arr_delay_mean.to_numpy(), months.litres_per_pax_per_100km.to_numpy()
    )

    fit = (
        carriers.fuel_vs_delay(spark, small_data, excluded_carriers=excluded)
        .first()
        .asDict()
    )

    assert fit.pop("significant") == (expected["slope_p"] < 0.05)
    assert fit == close_to({name: expected[name] for name in fit})


def test_weather_delay(spark, small_data, flights, by_weather):
    expected = []
    for code, x in by_weather.items():
        n, (q1, q3) = (flights.weather_code_org == code).sum(), np.quantile(
            x, [0.25, 0.75]
        )
        iqr_delays = x[(x > q1) & (x < q3)]
        counts = (code, n, n - len(x), (n - len(x)) / len(flights))
        iqr_stats = (
            len(iqr_delays),
            iqr_delays.mean(),
            brute_force.shapiro_w(iqr_delays),
        )
        expected.append(close_to((*counts, x.mean(), q1, q3, *iqr_stats)))

    assert collect_sorted_rows(weather.weather_delay(spark, small_data)) == expected


def test_weather_normality_distinguishes_normal_from_uniform_within_iqr(
    spark, data_folder
):
    delays_by_city = {
        "Reno, NV": [brute_force.NORMAL.inv_cdf(i / 100) for i in range(1, 100)],
        "Waco, TX": range(99),
    }
    rows = [
        {"fl_date": DAY, "origin_city_name": city, "arr_delay": delay}
        for city, iqr_delays in delays_by_city.items()
        for delay in [*iqr_delays, *[-500, 500] * 60, None]
    ]
    data_dir = data_folder(
        flights=rows, weather=[{"obs_date": DAY, "reno_nv": "Clear", "waco_tx": "Snow"}]
    )

    results = collect_sorted_rows(
        weather.weather_normality(spark, data_dir), "weather_code", "n", "is_normal"
    )

    assert results == [(0, 99, True), (3, 99, False)]


def test_weather_anova(spark, small_data, by_weather):
    all_delays = np.concatenate(list(by_weather.values()))
    ss_within = sum(len(x) * x.var() for x in by_weather.values())
    ss_between = len(all_delays) * all_delays.var() - ss_within
    f = ss_between / 3 / ss_within * (len(all_delays) - 4)
    p = brute_force.f_upper_tail(f, 3, len(all_delays) - 4)

    row = weather.weather_anova(spark, small_data).first()

    assert row == close_to((4, len(all_delays), ss_between, ss_within, f, p, p < 0.05))


def test_weather_pairwise_tests(spark, small_data, by_weather):
    rows = collect_sorted_rows(weather.weather_pairwise_tests(spark, small_data))

    assert [row[:2] for row in rows] == [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]
    for row in rows:
        a, b = by_weather[row[0]], by_weather[row[1]]
        t, p = brute_force.pooled_t(a, b)
        assert row[2:] == close_to((len(a), len(b), a.mean(), b.mean(), t, p, p < 0.05))


def test_approx_quartiles_are_within_rank_error_tolerance(spark, small_data, flights):
    delays_by_airport = (
        flights.dropna(subset=["arr_delay"]).groupby("origin_airport_id").arr_delay
    )

    rows = collect_sorted_rows(profiling.approx_delay_quantiles(spark, small_data))

    assert [row[:2] for row in rows] == list(delays_by_airport.size().items())
    for airport, n, *quartiles in rows:
        x = delays_by_airport.get_group(airport)
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (x == estimate).any()
            assert (
                (x < estimate).sum() - 0.01 * n
                <= p * n
                <= (x <= estimate).sum() + 0.01 * n + 1
            )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_folder
):
    base_row = {"origin_airport_id": 1, "fl_date": DAY}
    bulk_rows = [
        base_row | {"tail_num": f"N{i}", "dest_airport_id": i % 7}
        for i in range(50_000)
    ]
    edge_cases = [
        base_row | {"origin_airport_id": 2, "tail_num": tail_num}
        for tail_num in ("", "n1", "N1", None)
    ]

    counts = collect_sorted_rows(
        profiling.approx_distinct_counts(
            spark, data_folder(flights=bulk_rows + edge_cases)
        )
    )
    with_duplicates = collect_sorted_rows(
        profiling.approx_distinct_counts(
            spark, data_folder(flights=edge_cases + bulk_rows[::-3] + bulk_rows)
        )
    )

    assert counts == [
        (1, 2019, 50_000, pytest.approx(50_000, rel=0.03), 7),
        (2, 2019, 4, 3, 0),
    ]
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in counts]


def test_weather_falls_back_to_first_city_column_in_state(spark, data_folder):
    weather_rows = [
        {
            "row_no": 9,
            "obs_date": DAY,
            "waco_tx": "Clear",
            "austin_tx": "Clear",
            "reno_nv": "Clear",
        },
        {
            "row_no": 2,
            "obs_date": DAY,
            "waco_tx": "Rain",
            "austin_tx": None,
            "reno_nv": "Snow",
        },
    ]
    cities = ["Austin, TX", "El Paso, TX", "RENO, NV", "Reno, NV\t", "Ponce, PR", None]
    flight_rows = [{"fl_date": DAY, "origin_city_name": city} for city in cities] + [
        {"origin_city_name": "Waco, TX"}
    ]

    result_df = weather.flight_weather(
        spark, data_folder(flights=flight_rows, weather=weather_rows)
    )

    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        ("austin_tx", None),
        ("waco_tx", 2),
        ("reno_nv", 3),
        *[(None, None)] * 3,
        ("waco_tx", None),
    ]
