-- Every piece of every run's city list, without Unicode white space at its ends.
SELECT run_id, position::INT AS position,
    regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS name
FROM ingest_runs, unnest(string_split(cities, ',')) WITH ORDINALITY pieces(piece, position)
WHERE cities <> ''
