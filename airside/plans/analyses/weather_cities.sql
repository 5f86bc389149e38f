-- The city columns of the weather sheet and their places, from 0.
SELECT column_name AS city_column, (column_index - 3)::INT AS city_ord
FROM duckdb_columns()
WHERE table_name = 'weather' AND column_name NOT IN ('row_no', 'obs_date')
