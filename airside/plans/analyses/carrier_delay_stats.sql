SELECT op_unique_carrier, measure, count(x) AS n, min(x) AS min_delay, max(x) AS max_delay, avg(x) AS mean_delay
FROM flights UNPIVOT INCLUDE NULLS (x FOR measure IN (dep_delay, arr_delay))
WHERE op_unique_carrier IS NOT NULL
GROUP BY ALL
