SELECT row_number() OVER (ORDER BY arr_delay ASC NULLS LAST, flight_id) - 1 AS row_index,
       year(fl_date)::INT AS fl_year,
       origin_airport_id, origin_city_name, dest_airport_id, dest_city_name
FROM flights
