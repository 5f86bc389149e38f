WITH counted AS (
    FROM (SELECT 'flights' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM flights)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'flights_test' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM flights_test)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'passengers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM passengers)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'fuel_consumption' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM fuel_consumption)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
)
SELECT table_name, column_name, n_rows, n_rows - n_present AS n_null,
       100e0 * n_null / nullif(n_rows, 0) AS pct_of_rows,
       100e0 * n_null / nullif(n_present, 0) AS pct_of_non_null
FROM counted
