WITH flown AS (
    SELECT op_unique_carrier, year(fl_date)::INT AS year, month(fl_date)::INT AS month,
           avg(arr_delay) AS arr_delay_mean, coalesce(sum(distance), 0) AS distance_total
    FROM flights WHERE op_unique_carrier IS NOT NULL AND year(fl_date) >= 2018 GROUP BY ALL
), carried AS (
    SELECT unique_carrier AS op_unique_carrier, year, month,
           avg(p.passengers / departures_performed) AS pax_per_flight
    FROM passengers p WHERE departures_performed <> 0 GROUP BY ALL
), burned AS (
    SELECT unique_carrier AS op_unique_carrier, year, month, sum(total_gallons) AS total_gallons
    FROM fuel_consumption GROUP BY ALL
)
SELECT *,
       total_gallons * 3.785411784 / nullif(distance_total * 1.609344 / 100, 0) / nullif(pax_per_flight, 0)
           AS litres_per_pax_per_100km
FROM flown
LEFT JOIN carried USING (op_unique_carrier, year, month)
LEFT JOIN burned USING (op_unique_carrier, year, month)
