SELECT region, window_start, count(*) AS event_count, max(mag) AS max_magnitude
FROM (
    SELECT region, mag, epoch_ms((floor(time / 21600000)::BIGINT - unnest(range(4))) * 21600000) AS window_start
    FROM (SELECT * FROM deliveries QUALIFY arrival = max(arrival) OVER (PARTITION BY id))
    WHERE mag IS NOT NULL AND time IS NOT NULL AND region IS NOT NULL
)
GROUP BY ALL
