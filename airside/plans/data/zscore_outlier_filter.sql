SELECT flight_id, arr_delay, coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0) AS z_score
FROM (SELECT flight_id, arr_delay, coalesce(arr_delay, 0) AS x FROM flights)
QUALIFY abs(z_score) < 3
