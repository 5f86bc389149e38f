SELECT origin_airport_id, fl_date, count(*) AS n_flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay, avg(taxi_out) AS avg_taxi_out
FROM flights
WHERE origin_airport_id IS NOT NULL AND fl_date IS NOT NULL
GROUP BY origin_airport_id, fl_date
