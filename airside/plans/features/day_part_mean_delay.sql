WITH binned AS (
    SELECT flight_id, arr_delay, crs_dep_time // 100 AS hr,
           CASE WHEN hr < 2 OR hr > 21 THEN 'late_night' WHEN hr < 6 THEN 'morning' WHEN hr < 10 THEN 'noon'
                WHEN hr < 14 THEN 'afternoon' WHEN hr < 18 THEN 'evening' WHEN hr < 22 THEN 'night' END AS dep_hr_bin
    FROM flights
)
SELECT flight_id, dep_hr_bin,
       CASE WHEN hr IS NOT NULL THEN avg(arr_delay) OVER (PARTITION BY dep_hr_bin) END AS bin_mean_delay
FROM binned
