-- The archived readings whose time starts with a real date.
SELECT *, try_cast(left(time, 10) AS DATE) AS date
FROM hourly_readings
WHERE try_cast(left(time, 10) AS DATE)::VARCHAR = left(time, 10) AND length(time) >= 10
