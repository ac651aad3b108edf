SELECT 'raw_earthquakes' AS table_name, 'id' AS column_name, url AS row_ref FROM raw_earthquakes WHERE id IS NULL
UNION ALL
SELECT 'fact_earthquakes', name, id
FROM (SELECT COLUMNS(*)::TEXT FROM facts)
UNPIVOT INCLUDE NULLS (value FOR name IN (significance, risk_index, location_id, source_id, event_time))
WHERE value IS NULL
UNION ALL
SELECT 'fct_earthquake_daily_stats', unnest(['latitude', 'longitude']), event_date::TEXT
FROM daily_stats WHERE origin = 'raw' AND latitude IS NULL
