WITH coded AS (
    SELECT weather_code_org AS weather_code, arr_delay,
           quantile_cont(arr_delay, 0.25) OVER kind AS q1, quantile_cont(arr_delay, 0.75) OVER kind AS q3
    FROM flights JOIN ${flight_weather} USING (flight_id)
    WHERE weather_code_org IS NOT NULL
    WINDOW kind AS (PARTITION BY weather_code_org)
), kept AS (
    SELECT weather_code, arr_delay, stddev_samp(arr_delay) OVER code * pow(count(*) OVER code, -0.2) AS bandwidth,
           min(arr_delay) OVER code AS low, max(arr_delay) OVER code AS high
    FROM coded
    WHERE arr_delay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    WINDOW code AS (PARTITION BY weather_code)
), grid AS (
    SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * grid_no / 199 AS x,
           exp(-pow((x - arr_delay) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi()) AS height
    FROM (SELECT *, unnest(range(200))::INT AS grid_no FROM kept WHERE low < high)
)
SELECT weather_code, grid_no, x, if(avg(height) < 1e-12, 0, avg(height)) AS density, bandwidth
FROM grid
GROUP BY weather_code, grid_no, x, bandwidth
