SELECT latitude, longitude, depth, date_day,
       count(*) FILTER (date_day = event_date) AS event_count,
       coalesce(sum(risk) FILTER (date_day = event_date), 0)::DOUBLE AS risk_sum,
       count(*) AS event_count_7d,
       coalesce(sum(risk), 0)::DOUBLE AS risk_sum_7d
FROM (
    SELECT *, risk_index::DECIMAL(18, 4) AS risk, event_date + unnest(range(7))::INT AS date_day
    FROM counted_events WHERE is_complete
)
WHERE date_day BETWEEN '2000-01-01' AND '2024-01-31'
GROUP BY ALL
