WITH days AS (
    SELECT origin_airport_id, fl_date, avg(dep_delay) AS day_dep_delay, avg(arr_delay) AS day_arr_delay
    FROM flights WHERE origin_airport_id IS NOT NULL AND fl_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       avg(day_dep_delay) OVER lagged AS airport_30d_avg_dep_delay,
       avg(day_arr_delay) OVER lagged AS airport_30d_avg_arr_delay,
       min(day_dep_delay) OVER lagged AS airport_30d_min_dep_delay,
       max(day_dep_delay) OVER lagged AS airport_30d_max_dep_delay,
       min(day_arr_delay) OVER lagged AS airport_30d_min_arr_delay,
       max(day_arr_delay) OVER lagged AS airport_30d_max_arr_delay
FROM days
WINDOW lagged AS (PARTITION BY origin_airport_id ORDER BY fl_date ROWS BETWEEN 36 PRECEDING AND 7 PRECEDING)
