WITH flown(key_kind, key_value) AS (
    SELECT 'airport', unnest([origin_airport_id, dest_airport_id])::VARCHAR FROM flights
    UNION SELECT 'carrier', op_unique_carrier FROM flights
), reported(key_kind, key_value) AS (
    SELECT 'airport', unnest([origin_airport_id, dest_airport_id])::VARCHAR FROM passengers
    UNION SELECT 'carrier', unique_carrier FROM passengers
)
SELECT *, 'flights' AS only_in FROM (FROM flown EXCEPT FROM reported) WHERE key_value IS NOT NULL
UNION ALL
SELECT *, 'passengers' FROM (FROM reported EXCEPT FROM flown) WHERE key_value IS NOT NULL
