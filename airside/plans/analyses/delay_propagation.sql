WITH kept AS (
    SELECT dep_delay, arr_delay AS y, if(fl_date IS NULL OR mkt_carrier_fl_num IS NULL, NULL, dep_delay) AS x
    FROM flights
    WHERE (arr_delay < 500 AND dep_delay > 1500) IS NOT TRUE
)
SELECT count(*) FILTER (y > 0) AS late_arrivals,
       count(*) FILTER (y > 0 AND dep_delay > 0) AS departed_late,
       count(*) FILTER (y > 0 AND y < dep_delay) AS made_up_time,
       departed_late / nullif(late_arrivals, 0) AS share_departed_late,
       made_up_time / nullif(late_arrivals, 0) AS share_made_up,
       count(x + y) AS n_complete,
       regr_intercept(y, x) AS intercept,
       regr_sxy(y, x) / nullif(regr_sxx(y, x), 0) AS slope,
       sqrt((regr_syy(y, x) - slope * regr_sxy(y, x)) / nullif((n_complete - 2) * regr_sxx(y, x), 0)) AS slope_se,
       regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS pearson_r,
       pearson_r * pearson_r AS r_squared
FROM kept
