WITH known AS (
    SELECT op_unique_carrier, count(*) AS n, row_number() OVER (ORDER BY op_unique_carrier) - 1 AS code
    FROM flights WHERE op_unique_carrier IS NOT NULL GROUP BY op_unique_carrier
), scheduled AS (
    SELECT op_unique_carrier, count(*) AS n
    FROM flights_test WHERE op_unique_carrier IS NOT NULL GROUP BY op_unique_carrier
), coded AS (
    SELECT op_unique_carrier, coalesce(code, (SELECT count(*) FROM known))::INT AS carrier,
           coalesce(known.n, 0) AS n_history, coalesce(scheduled.n, 0) AS n_scoring
    FROM known FULL JOIN scheduled USING (op_unique_carrier)
)
SELECT op_unique_carrier, carrier, carrier + 1 AS carrier_id, n_history, n_scoring FROM coded
