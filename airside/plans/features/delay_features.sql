WITH filled AS (
    SELECT * EXCLUDE (dep_hr, arr_hr) REPLACE (
        coalesce(airport_30d_avg_taxi_in, (SELECT avg(taxi_in) FROM flights)) AS airport_30d_avg_taxi_in
    )
    FROM ${rolling_features}
)
SELECT flight_id, cancelled, COLUMNS('_30d_'),
       (region = 'pacific')::INT AS reg_pacific,
       (region = 'mountain')::INT AS reg_mountain,
       (region = 'westNorthCentral')::INT AS reg_west_north_central,
       (region = 'westSouthCentral')::INT AS reg_west_south_central,
       (region = 'eastNorthCentral')::INT AS reg_east_north_central,
       (region = 'eastSouthCentral')::INT AS reg_east_south_central,
       (region = 'middleAtlantic')::INT AS reg_middle_atlantic,
       (region = 'newEngland')::INT AS reg_new_england,
       (region = 'southAtlantic')::INT AS reg_south_atlantic,
       (region = 'N/A')::INT AS reg_na,
       (delay_type = 0)::INT AS d_type_0,
       (delay_type = 1)::INT AS d_type_1,
       (delay_type = 2)::INT AS d_type_2,
       (delay_type = 3)::INT AS d_type_3,
       (delay_type = 4)::INT AS d_type_4,
       (delay_type = 5)::INT AS d_type_5,
       arr_delay
FROM flights
JOIN filled USING (flight_id)
JOIN ${flight_attributes} USING (flight_id)
JOIN ${delay_causes} USING (flight_id)
WHERE arr_delay IS NOT NULL AND cancelled IS NOT NULL AND COLUMNS('_30d_') IS NOT NULL
