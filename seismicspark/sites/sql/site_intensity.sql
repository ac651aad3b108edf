WITH near AS (
    SELECT s.site_id, e.*
    FROM valid_sites s
    JOIN counted_events e ON e.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE is_on_globe
      AND 12742.0176 * asin(least(1, sqrt(
          sin(radians(s.latitude - e.latitude) / 2) ^ 2
          + cos(radians(s.latitude)) * cos(radians(e.latitude))
          * sin(radians(s.longitude - e.longitude) / 2) ^ 2))) <= 100
)
SELECT site_id, count(id) AS event_count, avg(mag) AS avg_magnitude, max(mag) AS max_magnitude,
       max(risk_index) AS max_risk_index
FROM building_sites LEFT JOIN near USING (site_id)
GROUP BY site_id
