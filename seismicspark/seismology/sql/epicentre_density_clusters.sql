WITH RECURSIVE spots AS (
    SELECT latitude, longitude, min(id) AS spot, count(*) AS events FROM stored_events WHERE is_on_globe GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT p.spot AS a, q.spot AS b, q.events
    FROM spots p JOIN spots q ON q.latitude BETWEEN p.latitude - 0.05 AND p.latitude + 0.05
    WHERE 12742.0176 * asin(least(1, sqrt(
        sin(radians(p.latitude - q.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(q.latitude))
        * sin(radians(p.longitude - q.longitude) / 2) ^ 2))) <= 5
),
core AS (SELECT a AS spot FROM links GROUP BY a HAVING sum(events) >= 10),
labels(spot, label) USING KEY (spot) AS (
    SELECT spot, spot FROM core
    UNION ALL
    SELECT b, min(sender.label)
    FROM labels sender JOIN links ON sender.spot = a JOIN recurring.labels receiver ON receiver.spot = b
    WHERE sender.label < receiver.label
    GROUP BY b
),
roles AS (
    SELECT a AS spot, min(label) AS cluster_id,
           CASE WHEN bool_or(labels.spot = a) THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS role
    FROM links LEFT JOIN labels ON labels.spot = b
    GROUP BY a
)
SELECT id, role, cluster_id FROM stored_events JOIN spots USING (latitude, longitude) JOIN roles USING (spot)
