SELECT id, title, event_time, magnitude, significance, tsunami_caused, risk_index,
       latitude, longitude, depth, net, code,
       strftime(d, '%A') AS day_name,
       date_trunc('week', d)::DATE AS iso_week_start_date,
       date_trunc('month', d)::DATE AS month_start_date,
       year(d)::INT AS year_number
FROM facts
LEFT JOIN locations USING (location_id)
LEFT JOIN event_sources USING (source_id)
LEFT JOIN range(DATE '2000-01-01', DATE '2024-02-01', INTERVAL 1 DAY) calendar(d) ON d = event_time::DATE
