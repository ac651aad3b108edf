WITH daily AS (
    SELECT region, event_date, count(*) AS event_count, max(mag) AS max_magnitude
    FROM counted_events WHERE region IS NOT NULL AND time IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(sum(b.event_count), 0) AS total, coalesce(sum(b.event_count * b.event_count), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON d.region = b.region AND b.event_date BETWEEN d.event_date - 30 AND d.event_date - 1
    GROUP BY ALL
)
SELECT region, event_date, event_count, total / 30 AS baseline_mean,
       sqrt(30 * squares - total * total) / 30 AS baseline_stddev, max_magnitude
FROM compared
WHERE event_count >= 5 AND 30 * event_count - total > sqrt(9 * (30 * squares - total * total))
