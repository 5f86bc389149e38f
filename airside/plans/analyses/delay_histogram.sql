WITH kept AS (
    SELECT 'all' AS cleaning, arr_delay AS x FROM flights WHERE arr_delay IS NOT NULL
    UNION ALL
    SELECT 'zscore', arr_delay FROM ${typical_arrival_delays}
), ranges AS (
    SELECT cleaning, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) - min(x) + 2 * pad AS width
    FROM kept GROUP BY cleaning
), counts AS (
    SELECT cleaning, least(floor((x - low) * 100 / width), 99)::INT AS bin_no, count(*) AS n
    FROM kept JOIN ranges USING (cleaning) GROUP BY ALL
)
SELECT cleaning, bin_no, low + width * bin_no / 100 AS bin_low, low + width * (bin_no + 1) / 100 AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (cleaning, bin_no)
