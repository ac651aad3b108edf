SELECT level,
       CASE WHEN level = 'all' THEN DATE '2000-01-01' ELSE date_trunc(level, day)::DATE END AS period_start,
       count(DISTINCT day) AS day_count,
       count(DISTINCT event_date) AS active_days,
       count(id) AS event_count,
       count(DISTINCT (latitude, longitude, depth)) FILTER (is_complete) AS location_count,
       max(mag) AS max_magnitude,
       coalesce(sum(risk_index::DECIMAL(18, 4)), 0)::DOUBLE AS risk_sum
FROM (
    SELECT day::DATE AS day, unnest(['day', 'month', 'quarter', 'year', 'all']) AS level
    FROM range(DATE '2000-01-01', DATE '2024-02-01', INTERVAL 1 DAY) days(day)
)
LEFT JOIN counted_events ON day = event_date
GROUP BY ALL
