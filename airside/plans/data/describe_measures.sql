SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS sd_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM flights UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    dep_delay, taxi_out, taxi_in, arr_delay, crs_elapsed_time, actual_elapsed_time, air_time, distance,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, total_add_gtime,
    longest_add_gtime))
GROUP BY column_name
