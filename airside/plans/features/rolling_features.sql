WITH taxi AS ${taxi_rolling}
SELECT flight_id, crs_dep_time // 100 AS dep_hr, crs_arr_time // 100 AS arr_hr,
       a.* EXCLUDE (origin_airport_id, fl_date, day_dep_delay, day_arr_delay),
       c.* EXCLUDE (op_unique_carrier, fl_date, day_dep_delay, day_arr_delay),
       o.avg_taxi_30d AS airport_30d_avg_taxi_out, i.avg_taxi_30d AS airport_30d_avg_taxi_in
FROM flights f
LEFT JOIN ${airport_rolling} a ON a.origin_airport_id = f.origin_airport_id AND a.fl_date = f.fl_date
LEFT JOIN ${carrier_rolling} c ON c.op_unique_carrier = f.op_unique_carrier AND c.fl_date = f.fl_date
LEFT JOIN taxi o ON o.direction = 'out' AND o.airport_id = f.origin_airport_id
                AND o.sched_hr = crs_dep_time // 100 AND o.fl_date = f.fl_date
LEFT JOIN taxi i ON i.direction = 'in' AND i.airport_id = f.dest_airport_id
                AND i.sched_hr = crs_arr_time // 100 AND i.fl_date = f.fl_date
