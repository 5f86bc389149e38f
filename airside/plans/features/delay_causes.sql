SELECT flight_id,
       CASE greatest(nas_delay, late_aircraft_delay, carrier_delay, weather_delay, security_delay, 0)
            WHEN 0 THEN 0 WHEN nas_delay THEN 2 WHEN late_aircraft_delay THEN 1
            WHEN carrier_delay THEN 3 WHEN weather_delay THEN 4 ELSE 5 END AS delay_type,
       coalesce(nas_delay + late_aircraft_delay + carrier_delay + weather_delay + security_delay, 0) AS total_delays
FROM flights
