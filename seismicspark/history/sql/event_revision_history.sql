WITH marked AS (
    SELECT *, (mag, place, time, status) IS DISTINCT FROM lag((mag, place, time, status)) OVER turns AS opens
    FROM deliveries WINDOW turns AS (PARTITION BY id ORDER BY arrival)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY arrival)::INT AS version FROM marked)
SELECT id, version, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       mag, place, epoch_ms(time) AS event_time, status, count(*) AS deliveries
FROM numbered
GROUP BY id, version, mag, place, time, status
