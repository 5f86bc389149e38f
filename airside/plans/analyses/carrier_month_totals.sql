SELECT op_unique_carrier, month(fl_date)::INT AS month,
       coalesce(sum(f.flights), 0)::BIGINT AS flights,
       coalesce(sum(cancelled), 0)::BIGINT AS cancelled,
       coalesce(sum(diverted), 0)::BIGINT AS diverted,
       coalesce(sum(distance), 0) AS distance,
       coalesce(sum(air_time), 0) AS air_time,
       coalesce(sum(crs_elapsed_time), 0) AS crs_elapsed_time,
       coalesce(sum(actual_elapsed_time), 0) AS actual_elapsed_time,
       coalesce(sum(taxi_out), 0) AS taxi_out,
       coalesce(sum(taxi_in), 0) AS taxi_in,
       coalesce(sum(arr_delay), 0) AS arr_delay,
       coalesce(sum(carrier_delay), 0) AS carrier_delay,
       coalesce(sum(weather_delay), 0) AS weather_delay,
       coalesce(sum(nas_delay), 0) AS nas_delay,
       coalesce(sum(security_delay), 0) AS security_delay,
       coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_delay
FROM flights f
WHERE op_unique_carrier IS NOT NULL AND fl_date IS NOT NULL
GROUP BY ALL
