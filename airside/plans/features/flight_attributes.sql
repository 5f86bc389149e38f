SELECT flight_id, year(fl_date)::INT AS year, month(fl_date)::INT AS month, day(fl_date)::INT AS day,
       (isodow(fl_date) - 1)::INT AS day_of_week, crs_dep_time // 100 AS dep_hr, crs_arr_time // 100 AS arr_hr,
       right(origin_city_name, 2) AS dep_state,
       -- The nine divisions of the US Census Bureau and their states.
       CASE WHEN dep_state IN ('WA', 'OR', 'CA', 'AK', 'HI') THEN 'pacific'
            WHEN dep_state IN ('MT', 'ID', 'WY', 'NV', 'UT', 'CO', 'AZ', 'NM') THEN 'mountain'
            WHEN dep_state IN ('ND', 'SD', 'NE', 'KS', 'MN', 'IA', 'MO') THEN 'westNorthCentral'
            WHEN dep_state IN ('OK', 'TX', 'AR', 'LA') THEN 'westSouthCentral'
            WHEN dep_state IN ('WI', 'IL', 'MI', 'IN', 'OH') THEN 'eastNorthCentral'
            WHEN dep_state IN ('KY', 'TN', 'MS', 'AL') THEN 'eastSouthCentral'
            WHEN dep_state IN ('NY', 'PA', 'NJ') THEN 'middleAtlantic'
            WHEN dep_state IN ('ME', 'VT', 'NH', 'MA', 'CT', 'RI') THEN 'newEngland'
            WHEN dep_state IN ('WV', 'MD', 'DE', 'DC', 'VA', 'NC', 'SC', 'GA', 'FL') THEN 'southAtlantic'
            ELSE 'N/A' END AS region
FROM flights
