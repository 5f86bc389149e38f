WITH hourly AS (
    SELECT CASE WHEN air_time < 180 THEN 'SHORT' WHEN air_time > 360 THEN 'LONG' ELSE 'MEDIUM' END AS haul,
           wheels_off // 100 AS take_off_hr, count(*) AS n_flights
    FROM flights
    WHERE wheels_off IS NOT NULL AND air_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(n_flights) OVER (PARTITION BY haul))::BIGINT AS class_flights,
       row_number() OVER (PARTITION BY haul ORDER BY n_flights DESC, take_off_hr) = 1 AS is_peak
FROM hourly
