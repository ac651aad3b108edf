WITH RECURSIVE shocks AS (
    SELECT id, mag, time, event_time, latitude, longitude
    FROM stored_events WHERE is_on_globe AND mag IS NOT NULL AND time IS NOT NULL
),
links AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b
    FROM shocks p JOIN shocks q ON q.time BETWEEN p.time - 86400000 AND p.time + 86400000
    WHERE 12742.0176 * asin(least(1, sqrt(
        sin(radians(p.latitude - q.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(q.latitude))
        * sin(radians(p.longitude - q.longitude) / 2) ^ 2))) <= 20
),
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM shocks
    UNION ALL
    SELECT b, min(sender.label)
    FROM labels sender JOIN links ON sender.id = a JOIN recurring.labels receiver ON receiver.id = b
    WHERE sender.label < receiver.label
    GROUP BY b
),
members AS (
    SELECT *, first_value(id) OVER by_size AS mainshock_id, first_value(time) OVER by_size AS mainshock_time
    FROM shocks JOIN labels USING (id)
    WINDOW by_size AS (PARTITION BY label ORDER BY mag DESC, time, id)
)
SELECT first(id ORDER BY time, id) AS first_id, mainshock_id, count(*) AS event_count, max(mag) AS max_magnitude,
       min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) FILTER (time < mainshock_time) AS foreshock_count
FROM members
GROUP BY mainshock_id
HAVING count(*) > 1
