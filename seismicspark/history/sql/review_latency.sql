WITH reviews AS (
    SELECT * FROM deliveries WHERE lower(status) = 'reviewed' QUALIFY arrival = min(arrival) OVER (PARTITION BY id)
),
networks AS (
    SELECT f.net, count(*) AS event_count, count(r.id) AS n, avg(abs(r.mag - f.mag)) AS avg_abs_change,
           list_sort(list((epoch_us(r.received_at) - epoch_us(f.received_at)) // 1000000)) AS latencies
    FROM first_deliveries f LEFT JOIN reviews r ON f.id = r.id
    WHERE lower(f.status) = 'automatic'
    GROUP BY f.net
)
SELECT net, event_count, n AS reviewed_count,
       latencies[(n + 1) // 2] AS median_seconds, latencies[(9 * n + 9) // 10] AS p90_seconds, avg_abs_change
FROM networks
