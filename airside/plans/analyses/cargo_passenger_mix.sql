SELECT unique_carrier,
       coalesce(sum(departures_scheduled) FILTER ((seats = 0 AND p.passengers = 0) IS NOT TRUE), 0)
           AS total_passenger_departures,
       coalesce(sum(departures_scheduled) FILTER (seats = 0 AND p.passengers = 0), 0) AS total_cargo_departures,
       sum(departures_scheduled) AS total_departures,
       100 * total_passenger_departures / total_departures AS pax_proba,
       100 * total_cargo_departures / total_departures AS cargo_proba
FROM passengers p
WHERE unique_carrier IS NOT NULL
GROUP BY unique_carrier
HAVING total_departures <> 0
