WITH judged AS (
    SELECT file_name, fl_date, loaded.line_id IS NOT NULL AS accepted,
           line_text = '' OR starts_with(line_text, ',fl_date,') AS skipped
    FROM flight_extract_lines LEFT JOIN ${load_flight_extracts} loaded USING (line_id)
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted AND NOT skipped) AS n_quarantined, count(*) FILTER (skipped) AS n_skipped,
       min(fl_date) AS first_date, max(fl_date) AS last_date
FROM judged
GROUP BY file_name
