WITH movements(direction, airport_id, sched_hr, fl_date, taxi) AS (
    SELECT 'out', origin_airport_id, crs_dep_time // 100, fl_date, taxi_out FROM flights
    UNION ALL
    SELECT 'in', dest_airport_id, crs_arr_time // 100, fl_date, taxi_in FROM flights
)
SELECT direction, airport_id, sched_hr, fl_date, avg(taxi) AS day_taxi,
       avg(avg(taxi)) OVER (
           PARTITION BY direction, airport_id, sched_hr ORDER BY fl_date ROWS BETWEEN 36 PRECEDING AND 7 PRECEDING
       ) AS avg_taxi_30d
FROM movements
WHERE airport_id IS NOT NULL AND sched_hr IS NOT NULL AND fl_date IS NOT NULL
GROUP BY direction, airport_id, sched_hr, fl_date
