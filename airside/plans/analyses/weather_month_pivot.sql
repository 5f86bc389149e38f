WITH coded AS (
    SELECT month(fl_date)::INT AS month, weather_code_org AS code,
           CASE WHEN arr_delay > quantile_cont(arr_delay, 0.25) OVER kind
                 AND arr_delay < quantile_cont(arr_delay, 0.75) OVER kind THEN arr_delay END AS typical
    FROM flights JOIN ${flight_weather} USING (flight_id)
    WINDOW kind AS (PARTITION BY weather_code_org)
)
SELECT month,
       coalesce(sum(typical) FILTER (code = 0), 0) AS delay_clear,
       coalesce(sum(typical) FILTER (code = 1), 0) AS delay_cloudy,
       coalesce(sum(typical) FILTER (code = 2), 0) AS delay_rain,
       coalesce(sum(typical) FILTER (code = 3), 0) AS delay_snow
FROM coded WHERE month IS NOT NULL GROUP BY month
