WITH counts AS (
    SELECT arr_delay, bandwidth, low, high, count(*) AS n
    FROM (
        SELECT arr_delay, stddev_samp(arr_delay) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth,
               min(arr_delay) OVER () AS low, max(arr_delay) OVER () AS high
        FROM ${typical_arrival_delays}
    )
    WHERE low < high
    GROUP BY ALL
), grid AS (
    SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * grid_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS grid_no FROM counts)
), estimate AS (
    SELECT grid_no, x, bandwidth,
           sum(n * exp(-pow((x - arr_delay) / bandwidth, 2) / 2)) / sum(n) / bandwidth / sqrt(2 * pi()) AS height
    FROM grid GROUP BY grid_no, x, bandwidth
)
SELECT grid_no, x, if(height < 1e-12, 0, height) AS density, bandwidth FROM estimate
