WITH near AS (
    SELECT s.site_id, e.*
    FROM valid_sites s
    JOIN stored_events e ON e.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE is_on_globe AND lower(type) = 'earthquake' AND mag BETWEEN -2 AND 10
      AND 12742.0176 * asin(least(1, sqrt(
          sin(radians(s.latitude - e.latitude) / 2) ^ 2
          + cos(radians(s.latitude)) * cos(radians(e.latitude))
          * sin(radians(s.longitude - e.longitude) / 2) ^ 2))) <= 100
),
exposed AS (
    SELECT site_id, project_id, coalesce(sum(risk_index::DECIMAL(18, 4)), 0)::DOUBLE AS exposure
    FROM valid_sites LEFT JOIN near USING (site_id) GROUP BY ALL
)
SELECT *,
       CASE WHEN project_id IS NOT NULL THEN rank() OVER (PARTITION BY project_id ORDER BY exposure)::INT END
           AS project_rank,
       cume_dist() OVER (ORDER BY exposure) AS portfolio_share
FROM exposed
