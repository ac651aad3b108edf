WITH runs AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE + 1, INTERVAL 1 DAY))::DATE AS run_date
    FROM deliveries
),
states AS (
    SELECT run_date, region, mag, status
    FROM runs JOIN deliveries ON received_at <= run_date + INTERVAL 6 HOUR
    QUALIFY arrival = max(arrival) OVER (PARTITION BY run_date, id)
)
SELECT run_date, region, count(*) AS event_count,
       count(*) FILTER (lower(status) = 'reviewed') AS reviewed_count, max(mag) AS max_magnitude
FROM states
WHERE mag IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
