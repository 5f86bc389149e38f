WITH inputs AS (
    SELECT * EXCLUDE (cancelled) FROM ${classifier_inputs} WHERE row_set = 'scoring' OR cancelled IN (0, 1)
)
SELECT row_set, flight_id,
       coalesce(
           (COLUMNS(* EXCLUDE (row_set, flight_id))
            - avg(COLUMNS(* EXCLUDE (row_set, flight_id))) FILTER (row_set = 'history') OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_set, flight_id))) FILTER (row_set = 'history') OVER (), 0),
           0
       )
FROM inputs
QUALIFY bool_or(row_set = 'history') OVER ()
