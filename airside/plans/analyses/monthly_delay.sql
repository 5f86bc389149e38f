WITH days AS (
    SELECT fl_date, avg(arr_delay) AS arr, avg(weather_delay) AS by_weather
    FROM flights WHERE fl_date IS NOT NULL GROUP BY fl_date
), months AS (
    SELECT month(fl_date)::INT AS month, count(*) AS n_days,
           avg(arr) AS mean_arr_delay, median(arr) AS median_arr_delay,
           avg(by_weather) AS mean_weather_delay, median(by_weather) AS median_weather_delay
    FROM days GROUP BY ALL
)
SELECT *,
       (row_number() OVER (ORDER BY mean_arr_delay DESC NULLS LAST, month))::INT AS rank_mean_arr,
       (row_number() OVER (ORDER BY median_arr_delay DESC NULLS LAST, month))::INT AS rank_median_arr,
       (row_number() OVER (ORDER BY mean_weather_delay DESC NULLS LAST, month))::INT AS rank_mean_weather,
       (row_number() OVER (ORDER BY median_weather_delay DESC NULLS LAST, month))::INT AS rank_median_weather
FROM months
