-- The arrival delays less than three population deviations from their mean.
SELECT arr_delay
FROM flights
WHERE arr_delay IS NOT NULL
QUALIFY stddev_pop(arr_delay) OVER () = 0
     OR abs(arr_delay - avg(arr_delay) OVER ()) < 3 * stddev_pop(arr_delay) OVER ()
