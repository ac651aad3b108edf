SELECT net, code, id, mag, time, updated, status
FROM (SELECT * FROM deliveries UNION ALL BY NAME SELECT * FROM stored_earthquakes)
WHERE net IS NOT NULL AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY net, code ORDER BY arrival DESC NULLS LAST, updated DESC NULLS LAST, id) = 1
