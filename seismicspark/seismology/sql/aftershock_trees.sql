WITH RECURSIVE shocks AS (
    SELECT id, mag, time, latitude, longitude
    FROM stored_events WHERE is_on_globe AND mag BETWEEN 2.5 AND 10 AND time IS NOT NULL
),
parents AS MATERIALIZED (
    SELECT e.id, arg_min(p.id, (-p.time, p.id)) AS parent_id
    FROM shocks e JOIN shocks p ON p.time < e.time AND p.time >= e.time - 2592000000
    WHERE p.mag - e.mag >= 0
      AND 12742.0176 * asin(least(1, sqrt(
          sin(radians(p.latitude - e.latitude) / 2) ^ 2
          + cos(radians(p.latitude)) * cos(radians(e.latitude))
          * sin(radians(p.longitude - e.longitude) / 2) ^ 2))) <= 50
    GROUP BY e.id
),
lineage(id, ancestor, steps) AS (
    SELECT id, id, 0 FROM shocks
    UNION ALL
    SELECT lineage.id, parent_id, steps + 1 FROM lineage JOIN parents ON ancestor = parents.id
)
SELECT id, parent_id, root_id, generation, descendant_count
FROM (SELECT id, arg_max(ancestor, steps) AS root_id, max(steps) AS generation FROM lineage GROUP BY id)
JOIN (SELECT ancestor AS id, count(*) - 1 AS descendant_count FROM lineage GROUP BY ancestor) USING (id)
LEFT JOIN parents USING (id)
