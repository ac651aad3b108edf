SELECT region, min_magnitude, count(*) AS event_count, avg(waited) AS mean_gap_ms,
       list_sort(list(waited))[count(*) // 2] AS median_gap_ms, max(waited) AS max_gap_ms,
       epoch_ms(TIMESTAMP '2024-02-01') - max(time) AS quiet_ms
FROM (
    SELECT region, min_magnitude, time,
           time - lag(time) OVER (PARTITION BY region, min_magnitude ORDER BY time) AS waited
    FROM stored_events JOIN (VALUES (1), (3), (5)) thresholds(min_magnitude) ON mag >= min_magnitude
    WHERE region IS NOT NULL AND event_time <= TIMESTAMP '2024-02-01'
)
GROUP BY region, min_magnitude
