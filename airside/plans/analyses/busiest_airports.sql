WITH scored AS (
    SELECT *,
           coalesce((movements - avg(movements) OVER y) / nullif(stddev_pop(movements) OVER y, 0), 0 * movements)
               AS z_movements,
           coalesce((pax - avg(pax) OVER y) / nullif(stddev_pop(pax) OVER y, 0), 0 * pax) AS z_pax
    FROM ${airport_year_traffic}
    WHERE year IN (2018, 2019)
    WINDOW y AS (PARTITION BY year)
)
SELECT year, airport_id,
       (row_number() OVER (PARTITION BY year ORDER BY z_movements * z_pax DESC NULLS LAST, airport_id))::INT
           AS airport_rank,
       city, movements, pax, z_movements, z_pax, z_movements * z_pax AS score
FROM scored LEFT JOIN airport_lookup ON airport = airport_id
QUALIFY airport_rank <= 10
