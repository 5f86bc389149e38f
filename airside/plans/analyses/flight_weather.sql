WITH observed AS ${weather_to_long},
names AS (
    SELECT name, regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g') AS slug, '_' || lower(right(name, 2)) AS ending
    FROM (SELECT origin_city_name AS name FROM flights UNION SELECT dest_city_name FROM flights)
), chosen AS (
    SELECT name, first(city_column ORDER BY city_column <> slug, city_ord) AS city_column
    FROM names JOIN ${weather_cities} ON city_column = slug OR ends_with(city_column, ending)
    GROUP BY name
)
SELECT flight_id,
       o.city_column AS city_column_org, at_origin.weather_code AS weather_code_org,
       d.city_column AS city_column_dest, at_dest.weather_code AS weather_code_dest
FROM flights
LEFT JOIN chosen o ON o.name = origin_city_name
LEFT JOIN chosen d ON d.name = dest_city_name
LEFT JOIN observed at_origin ON at_origin.obs_date = fl_date AND at_origin.city_column = o.city_column
LEFT JOIN observed at_dest ON at_dest.obs_date = fl_date AND at_dest.city_column = d.city_column
