WITH calendar AS (SELECT * FROM range(DATE '2000-01-01', DATE '2024-02-01', INTERVAL 1 DAY) days(date_day)),
keys(table_name, column_name, value) AS (
    SELECT 'raw_earthquakes', 'id', id FROM raw_earthquakes
    UNION ALL SELECT 'dim_date', 'date_day', date_day::TEXT FROM calendar
    UNION ALL SELECT 'dim_location', 'location_id', location_id FROM locations
    UNION ALL SELECT 'dim_source', 'source_id', source_id FROM event_sources
    UNION ALL SELECT 'fact_earthquakes', 'id', id FROM facts
),
fact_nulls AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (id, title, tsunami_caused))) AS "\0" FROM facts),
daily_nulls AS (
    SELECT count(*) - count(COLUMNS('event_date|latitude|longitude|event_count|avg_magnitude|activity_score')) AS "\0"
    FROM daily_stats WHERE origin = 'raw'
),
fact_orphans AS (
    SELECT count(*) FILTER (location_id NOT IN (SELECT location_id FROM locations)) AS location_id,
           count(*) FILTER (source_id NOT IN (SELECT source_id FROM event_sources)) AS source_id
    FROM facts
),
fact_ranges AS (
    SELECT count(*) FILTER (magnitude NOT BETWEEN -2 AND 10) AS magnitude,
           count(*) FILTER (significance NOT BETWEEN 0 AND 1000) AS significance,
           count(*) FILTER (tsunami_caused NOT BETWEEN 0 AND 1) AS tsunami_caused,
           count(*) FILTER (event_time > TIMESTAMP '2024-02-01') AS event_time
    FROM facts
),
results(table_name, check_name, column_name, failures) AS (
    SELECT table_name, 'not_null', column_name, count(*) - count(value) FROM keys GROUP BY ALL
    UNION ALL SELECT table_name, 'unique', column_name, count(value) FILTER (n > 1)
              FROM (SELECT *, count(*) AS n FROM keys GROUP BY ALL) GROUP BY ALL
    UNION ALL SELECT 'fact_earthquakes', 'not_null', * FROM (UNPIVOT fact_nulls ON COLUMNS(*))
    UNION ALL SELECT 'fct_earthquake_daily_stats', 'not_null', * FROM (UNPIVOT daily_nulls ON COLUMNS(*))
    UNION ALL SELECT 'fact_earthquakes', 'relationships', * FROM (UNPIVOT fact_orphans ON COLUMNS(*))
    UNION ALL SELECT 'fact_earthquakes', 'range', * FROM (UNPIVOT fact_ranges ON COLUMNS(*))
    UNION ALL SELECT 'dim_location', 'range', 'coordinates', count(*)
              FROM locations WHERE abs(latitude) > 90 OR abs(longitude) > 180 OR depth < 0
)
SELECT *, failures = 0 AS passed FROM results
