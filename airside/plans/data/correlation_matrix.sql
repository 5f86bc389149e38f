WITH cells AS (
    SELECT flight_id, name, x::DOUBLE AS x
    FROM flights UNPIVOT INCLUDE NULLS (x FOR name IN (
        dep_time, crs_dep_time, crs_arr_time, origin_airport_id, dest_airport_id, taxi_out, taxi_in, dep_delay,
        arr_delay, distance, air_time, crs_elapsed_time, carrier_delay, weather_delay, nas_delay,
        security_delay, late_aircraft_delay, cancelled))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN regr_sxx(b.x, a.x) > 0 AND regr_syy(b.x, a.x) > 0 THEN corr(a.x, b.x) END AS pearson_r
FROM cells a JOIN cells b USING (flight_id)
GROUP BY a.name, b.name
