SELECT flight_id, arr_delay, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT flight_id, arr_delay,
           quantile_cont(arr_delay, 0.25) OVER () AS q1, quantile_cont(arr_delay, 0.75) OVER () AS q3
    FROM flights
)
WHERE arr_delay BETWEEN lower_fence AND upper_fence
