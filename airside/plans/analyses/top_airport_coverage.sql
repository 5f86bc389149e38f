SELECT year, count(*) AS n_airports,
       100e0 * coalesce(sum(busiest.movements), 0) / nullif(sum(a.movements), 0) AS top_movements_pct,
       100e0 * coalesce(sum(busiest.pax), 0) / nullif(sum(a.pax), 0) AS top_pax_pct,
       CASE WHEN regr_sxx(a.pax, a.movements) > 0 AND regr_syy(a.pax, a.movements) > 0
            THEN corr(a.pax, a.movements) END AS pearson_r
FROM ${airport_year_traffic} a LEFT JOIN ${busiest_airports} busiest USING (year, airport_id)
WHERE year IN (2018, 2019)
GROUP BY year
