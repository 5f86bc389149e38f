SELECT origin_airport_id, fl_date, (count(*) OVER lagged)::INT AS n_days,
       avg(day_dep_delay) OVER lagged AS airport_30d_avg_dep_delay,
       avg(day_arr_delay) OVER lagged AS airport_30d_avg_arr_delay,
       min(day_dep_delay) OVER lagged AS airport_30d_min_dep_delay,
       max(day_dep_delay) OVER lagged AS airport_30d_max_dep_delay,
       min(day_arr_delay) OVER lagged AS airport_30d_min_arr_delay,
       max(day_arr_delay) OVER lagged AS airport_30d_max_arr_delay
FROM ${airport_rolling}
WINDOW lagged AS (
    PARTITION BY origin_airport_id ORDER BY fl_date
    RANGE BETWEEN INTERVAL 36 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
)
