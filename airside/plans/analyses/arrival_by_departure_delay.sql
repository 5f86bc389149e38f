SELECT dep_delay, count(*) AS n, avg(arr_delay) AS mean_arr_delay,
       mean_arr_delay - 1.96 * stddev_samp(arr_delay) / sqrt(n) AS ci_low,
       mean_arr_delay + 1.96 * stddev_samp(arr_delay) / sqrt(n) AS ci_high
FROM flights
WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dep_delay
