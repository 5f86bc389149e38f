WITH first_downloads AS (
    FROM weather WHERE obs_date IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY obs_date)
), cells AS (
    FROM first_downloads
    UNPIVOT INCLUDE NULLS (conditions FOR city_column IN (COLUMNS(* EXCLUDE (row_no, obs_date))))
)
SELECT obs_date, city_column, city_ord, conditions,
       CASE WHEN contains(conditions, 'Clear') THEN 0
            WHEN contains(conditions, 'Rain') THEN 2
            WHEN contains(conditions, 'Snow') THEN 3
            WHEN conditions IS NOT NULL THEN 1 END AS weather_code
FROM cells JOIN ${weather_cities} USING (city_column)
