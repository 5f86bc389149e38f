SELECT * EXCLUDE (day_dep_delay, day_arr_delay) FROM ${carrier_rolling}
