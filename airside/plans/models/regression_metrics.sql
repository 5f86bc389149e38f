SELECT forecast, count(minutes - arr_delay) AS n, avg(pow(minutes - arr_delay, 2)) AS mse, sqrt(mse) AS rmse,
       avg(abs(minutes - arr_delay)) AS mae,
       1 - mse / nullif(var_pop(arr_delay) FILTER (minutes IS NOT NULL), 0) AS r_squared
FROM (FROM flights JOIN ${rolling_features} USING (flight_id))
UNPIVOT INCLUDE NULLS (minutes FOR forecast IN (dep_delay, airport_30d_avg_arr_delay, carrier_30d_avg_arr_delay))
GROUP BY forecast
