WITH counted AS (
    SELECT count(DISTINCT COLUMNS(['fl_date', 'op_unique_carrier', 'tail_num', 'origin_airport_id', 'origin',
                                   'origin_city_name', 'dest_airport_id', 'dest', 'dest_city_name']))
    FROM flights
)
SELECT column_name, n_distinct
FROM counted UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
