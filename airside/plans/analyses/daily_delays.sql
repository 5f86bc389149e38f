SELECT fl_date, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, avg(weather_delay) AS avg_weather_delay
FROM flights
WHERE fl_date IS NOT NULL
GROUP BY fl_date
