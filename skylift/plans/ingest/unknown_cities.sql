SELECT run_id, position, name
FROM ({{requested_names}})
WHERE name NOT IN (SELECT city FROM locations)
