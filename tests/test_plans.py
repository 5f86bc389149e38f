"""Test that query plans prune columns, push down filters and avoid unnecessary shuffles of the flights table."""

import re

import pytest

from airside.operators.rolling import TAXI_OUT, with_rolling_features
from airside.plans.analyses import carriers
from airside.plans.data import profiling
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("job", "columns", "pushed_filter"),
    [
        (
            carriers.carrier_month_fuel,
            "fl_date op_unique_carrier arr_delay distance",
            "GreaterThanOrEqual(fl_date",
        ),
        (
            profiling.iqr_outlier_filter,
            "flight_id arr_delay",
            "LessThanOrEqual(arr_delay",
        ),
    ],
)
def test_flights_scan_uses_column_pruning_and_predicate_pushdown(
    spark, tiny_data, job, columns, pushed_filter
):
    plan = physical_plan(job(spark, tiny_data))

    ((filters, schema),) = re.findall(
        r"flights\.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed_filter in filters


def test_joins_two_years_of_hourly_airport_taxi_times_without_shuffle(spark):
    hourly_df = spark.range(350 * 24 * 730).selectExpr(
        "id AS flight_id",
        "id % 350 AS origin_airport_id",
        "int(id div 350 % 24) AS dep_hr",
        "date_add(DATE'2018-01-01', int(id div 8400)) AS fl_date",
        "double(id % 8400) AS day_taxi_out",
    )
    last_day_df = hourly_df.where("fl_date = '2019-12-31'")
    flights_df = last_day_df.selectExpr(
        "*", "dep_hr * 100 AS crs_dep_time", "0 AS crs_arr_time"
    )

    features_df = with_rolling_features(flights_df, history={TAXI_OUT: hourly_df})

    assert not re.search(r"\bExchange", physical_plan(features_df))
    assert (
        features_df.where("airport_30d_avg_taxi_out = flight_id % 8400").count() == 8400
    )
