SELECT target, class_value, count(*) AS n_flights,
       100e0 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS pct
FROM (
    SELECT 'cancelled' AS target, cancelled AS class_value FROM flights WHERE cancelled IS NOT NULL
    UNION ALL
    SELECT 'delay_type', delay_type FROM ${delay_causes}
)
GROUP BY target, class_value
