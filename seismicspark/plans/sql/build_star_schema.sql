WITH staged AS (
    SELECT id, title, mag, place, event_time, updated, tsunami, sig, net, code,
           magtype, type, status, longitude, latitude, depth, inserted_at
    FROM raw_events
),
daily AS (SELECT * EXCLUDE (origin) FROM daily_stats WHERE origin = 'raw'),
model_rows(layer, table_name, cells) AS (
    SELECT 'staging', 'stg_earthquakes', to_json(staged) ->> '$.*' FROM staged
    UNION ALL SELECT 'marts', 'dim_location', to_json(locations) ->> '$.*' FROM locations
    UNION ALL SELECT 'marts', 'dim_source', to_json(event_sources) ->> '$.*' FROM event_sources
    UNION ALL SELECT 'marts', 'fact_earthquakes', to_json(facts) ->> '$.*' FROM facts
    UNION ALL SELECT 'marts', 'fct_earthquake_daily_stats', to_json(daily) ->> '$.*' FROM daily
)
SELECT layer, table_name, count(*) AS row_count, max(len(cells))::INT AS column_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_count
FROM model_rows GROUP BY ALL
UNION ALL
SELECT 'marts', 'dim_date', DATE '2024-02-01' - DATE '2000-01-01', 28, 0
