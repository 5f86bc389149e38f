WITH states AS (
    SELECT right(name, 2) AS state, count(*) AS movements
    FROM (SELECT unnest([origin_city_name, dest_city_name]) AS name FROM flights WHERE fl_date IS NOT NULL)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT state, movements, 100e0 * movements / sum(movements) OVER () AS pct_of_total,
       (row_number() OVER ranking)::INT AS traffic_rank,
       100e0 * sum(movements) OVER ranking / sum(movements) OVER () AS cumulative_pct,
       2 * sum(movements) OVER ranking <= sum(movements) OVER () AS in_top_half
FROM states
WINDOW ranking AS (ORDER BY movements DESC, state)
