WITH periods AS (
    SELECT origin_airport_id, count(*) AS traffic, avg(taxi_out) AS taxi
    FROM flights
    WHERE origin_airport_id IS NOT NULL AND fl_date IS NOT NULL AND taxi_out IS NOT NULL
      AND dep_time // 100 BETWEEN 1 AND 24
    GROUP BY origin_airport_id, fl_date, (dep_time // 100 - 1) // 4
)
SELECT origin_airport_id, count(*) AS n_periods, avg(traffic) AS mean_traffic, avg(taxi) AS mean_taxi_out,
       CASE WHEN min(traffic) < max(traffic) THEN regr_slope(taxi, traffic) END AS slope,
       CASE WHEN min(traffic) < max(traffic) AND min(taxi) < max(taxi) THEN corr(taxi, traffic) END AS pearson_r
FROM periods
GROUP BY origin_airport_id
