-- The 24 classifier features of past and of scheduled flights that lack no required column.
WITH codes AS (SELECT op_unique_carrier, carrier FROM ${carrier_codes}),
rolled AS (
    SELECT 'history' AS row_set, * FROM flights JOIN ${rolling_features} USING (flight_id)
    UNION ALL BY NAME
    SELECT 'scoring' AS row_set, * FROM flights_test JOIN ${scoring_features} USING (flight_id)
)
SELECT row_set, flight_id, year(fl_date)::INT AS year, month(fl_date)::INT AS month, day(fl_date)::INT AS day,
       origin_airport_id, dep_hr, arr_hr, carrier,
       coalesce(crs_elapsed_time, (SELECT avg(crs_elapsed_time) FROM flights), 0) AS crs_elapsed_time,
       distance, dest_airport_id, coalesce(COLUMNS('_30d_'), 0), cancelled
FROM rolled JOIN codes USING (op_unique_carrier)
WHERE fl_date IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
  AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND distance IS NOT NULL
