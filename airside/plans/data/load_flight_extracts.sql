WITH split AS (
    SELECT line_id,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM flight_extract_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, ',fl_date,')
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){42}')
)
SELECT line_id,
       try_cast(f[2] AS DATE) AS fl_date,
       f[3] AS mkt_unique_carrier,
       f[4] AS branded_code_share,
       f[5] AS mkt_carrier,
       try_cast(f[6] AS INT) AS mkt_carrier_fl_num,
       f[7] AS op_unique_carrier,
       f[8] AS tail_num,
       try_cast(f[9] AS INT) AS op_carrier_fl_num,
       try_cast(f[10] AS BIGINT) AS origin_airport_id,
       f[11] AS origin,
       f[12] AS origin_city_name,
       try_cast(f[13] AS BIGINT) AS dest_airport_id,
       f[14] AS dest,
       f[15] AS dest_city_name,
       try_cast(f[16] AS INT) AS crs_dep_time,
       try_cast(f[17] AS INT) AS dep_time,
       try_cast(f[18] AS DOUBLE) AS dep_delay,
       try_cast(f[19] AS DOUBLE) AS taxi_out,
       try_cast(f[20] AS INT) AS wheels_off,
       try_cast(f[21] AS INT) AS wheels_on,
       try_cast(f[22] AS DOUBLE) AS taxi_in,
       try_cast(f[23] AS INT) AS crs_arr_time,
       try_cast(f[24] AS INT) AS arr_time,
       try_cast(f[25] AS DOUBLE) AS arr_delay,
       try_cast(f[26] AS INT) AS cancelled,
       f[27] AS cancellation_code,
       try_cast(f[28] AS INT) AS diverted,
       f[29] AS dup,
       try_cast(f[30] AS DOUBLE) AS crs_elapsed_time,
       try_cast(f[31] AS DOUBLE) AS actual_elapsed_time,
       try_cast(f[32] AS DOUBLE) AS air_time,
       try_cast(f[33] AS INT) AS flights,
       try_cast(f[34] AS DOUBLE) AS distance,
       try_cast(f[35] AS DOUBLE) AS carrier_delay,
       try_cast(f[36] AS DOUBLE) AS weather_delay,
       try_cast(f[37] AS DOUBLE) AS nas_delay,
       try_cast(f[38] AS DOUBLE) AS security_delay,
       try_cast(f[39] AS DOUBLE) AS late_aircraft_delay,
       try_cast(f[40] AS INT) AS first_dep_time,
       try_cast(f[41] AS DOUBLE) AS total_add_gtime,
       try_cast(f[42] AS DOUBLE) AS longest_add_gtime
FROM split
WHERE (f[2] IS NULL
       OR regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) >= DATE '0001-01-01')
  AND [] = [x FOR x IN list_select(f, [6, 9, 16, 17, 20, 21, 23, 24, 26, 28, 33, 40])
            IF NOT regexp_full_match(x, '-?[0-9]+(\.0+)?') OR x IS NOT NULL AND try_cast(x AS INT) IS NULL]
  AND [] = [x FOR x IN list_select(f, [10, 13])
            IF NOT regexp_full_match(x, '-?[0-9]+(\.0+)?') OR x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL]
  AND [] = [x FOR x IN list_select(f, [18, 19, 22, 25, 30, 31, 32, 34, 35, 36, 37, 38, 39, 41, 42])
            IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]
