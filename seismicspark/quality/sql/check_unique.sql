SELECT table_name, id, count(*) AS occurrences, count(DISTINCT whole_row) AS versions
FROM (
    SELECT 'raw_earthquakes' AS table_name, id, r AS whole_row FROM raw_earthquakes r
    UNION ALL SELECT 'fact_earthquakes', id, r FROM raw_earthquakes r WHERE mag IS NOT NULL
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
