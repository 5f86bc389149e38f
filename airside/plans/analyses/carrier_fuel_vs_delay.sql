SELECT op_unique_carrier, count(*) AS n_months, avg(x) AS mean_arr_delay, avg(y) AS mean_litres_per_pax_per_100km,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson_r
FROM (SELECT *, arr_delay_mean AS x, litres_per_pax_per_100km AS y FROM ${carrier_month_fuel})
WHERE x IS NOT NULL AND y IS NOT NULL AND total_gallons > 0 AND op_unique_carrier <> 'YX'
GROUP BY op_unique_carrier
