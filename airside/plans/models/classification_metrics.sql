SELECT op_unique_carrier,
       count(*) FILTER (arr_delay > 0 AND dep_delay > 0) AS tp,
       count(*) FILTER (arr_delay <= 0 AND dep_delay > 0) AS fp,
       count(*) FILTER (arr_delay > 0 AND dep_delay <= 0) AS fn,
       count(*) FILTER (arr_delay <= 0 AND dep_delay <= 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(5 * tp / nullif(5 * tp + fp + 4 * fn, 0), 0) AS f2
FROM flights
WHERE op_unique_carrier IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY op_unique_carrier
