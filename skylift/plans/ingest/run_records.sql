-- The records that each run asked for, with their location.
SELECT *
FROM ({{response_records}}) JOIN ({{selected_locations}}) USING (run_id, city)
WHERE date BETWEEN start_date AND end_date
