WITH grouped AS (
    SELECT unnest(['all', ['clear', 'cloudy', 'rain', 'snow'][weather_code_org + 1]]) AS group_name, arr_delay AS x
    FROM flights JOIN ${flight_weather} USING (flight_id)
    WHERE arr_delay IS NOT NULL
), boxes AS (
    SELECT group_name, quantile_cont(x, 0.25) AS q1, median(x) AS median_delay, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM grouped GROUP BY group_name
)
SELECT group_name, count(*) AS n, q1, median_delay, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers
FROM grouped JOIN boxes USING (group_name)
GROUP BY group_name, q1, median_delay, q3
