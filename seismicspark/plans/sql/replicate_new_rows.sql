WITH fresh AS (
    SELECT * FROM stored_earthquakes WHERE coalesce(updated >= (SELECT max(updated) FROM raw_earthquakes), true)
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM raw_earthquakes ANTI JOIN fresh USING (id)
