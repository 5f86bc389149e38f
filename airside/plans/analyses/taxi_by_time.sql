WITH movements AS (
    SELECT 'departure' AS direction, fl_date, dep_time // 100 AS hr, taxi_out AS taxi FROM flights
    UNION ALL
    SELECT 'arrival', fl_date, arr_time // 100, taxi_in FROM flights
)
SELECT direction,
       if(hr BETWEEN 1 AND 24, printf('Hours: %02d-%02d', (hr - 1) // 4 * 4 + 1, (hr - 1) // 4 * 4 + 4), 'Unavailable')
           AS bin_hours,
       count(fl_date) AS flight_count, avg(taxi) AS taxi_mean
FROM movements
GROUP BY ALL
