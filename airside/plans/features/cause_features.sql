SELECT inputs.* EXCLUDE (row_set, cancelled), weather_code_org, weather_code_dest, delay_type
FROM ${classifier_inputs} inputs
JOIN ${flight_weather} USING (flight_id)
JOIN ${delay_causes} USING (flight_id)
WHERE row_set = 'history' AND flight_id IN (SELECT flight_id FROM flights WHERE crs_elapsed_time IS NOT NULL)
