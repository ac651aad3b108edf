WITH strong AS (
    SELECT id, mag, latitude, longitude, CASE WHEN mag < 6 THEN 100 WHEN mag < 7 THEN 300 ELSE 1000 END AS reach_km
    FROM stored_events WHERE is_on_globe AND mag BETWEEN 4.5 AND 10
),
reached AS (
    SELECT id, site_id, project_id,
           12742.0176 * asin(least(1, sqrt(
               sin(radians(s.latitude - e.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(e.latitude))
               * sin(radians(s.longitude - e.longitude) / 2) ^ 2))) AS km
    FROM strong e JOIN valid_sites s ON s.latitude BETWEEN e.latitude - 10 AND e.latitude + 10
    WHERE km <= reach_km
)
SELECT id, mag AS magnitude, reach_km, count(site_id) AS site_count, count(DISTINCT project_id) AS project_count,
       first(site_id ORDER BY round(1000 * km), site_id) AS nearest_site_id,
       min(round(1000 * km))::BIGINT AS nearest_m
FROM strong LEFT JOIN reached USING (id)
GROUP BY ALL
