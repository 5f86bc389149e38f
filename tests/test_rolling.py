"""Tests for lagged rolling statistics: window frames and prevention of look-ahead leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from airside.operators.rolling import RollingWindow

DEPARTURE_STATISTICS = [
    f"airport_30d_{statistic}_dep_delay" for statistic in ("avg", "min", "max")
]


def scheduled_flight(airport_id, day):
    return {
        "fl_date": day and date(2018, 12, 31) + timedelta(day),
        "origin_airport_id": airport_id,
        "dest_airport_id": airport_id,
        "op_unique_carrier": "AA",
        "crs_dep_time": 2400,
        "crs_arr_time": 5,
    }


def completed_flight(airport_id, day, minutes):
    return scheduled_flight(airport_id, day) | dict.fromkeys(
        ["dep_delay", "arr_delay", "taxi_out", "taxi_in"], minutes
    )


HISTORY = [
    completed_flight(1, 1, 0),
    completed_flight(1, 1, 20),
    completed_flight(1, 2, 20),
    completed_flight(1, 5, 60),
    completed_flight(2, 1, 5),
    completed_flight(2, 2, 7),
]
NULL_STATISTICS = (None, None, None)


@pytest.mark.parametrize(("window", "offset"), [(0, 7), (30, -1)])
def test_rejects_empty_window_or_negative_offset(window, offset):
    with pytest.raises(ValueError, match="at least"):
        RollingWindow(window, offset)
