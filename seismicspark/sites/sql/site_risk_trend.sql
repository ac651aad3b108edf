WITH near AS (
    SELECT s.site_id, e.*
    FROM valid_sites s
    JOIN counted_events e ON e.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE is_on_globe AND event_date BETWEEN '2000-01-01' AND '2024-01-31'
      AND 12742.0176 * asin(least(1, sqrt(
          sin(radians(s.latitude - e.latitude) / 2) ^ 2
          + cos(radians(s.latitude)) * cos(radians(e.latitude))
          * sin(radians(s.longitude - e.longitude) / 2) ^ 2))) <= 100
),
monthly AS (
    SELECT site_id, date_trunc('month', event_date)::DATE AS month_start, count(*) AS n, max(mag) AS max_magnitude,
           sum(risk_index::DECIMAL(18, 4)) AS risk
    FROM near GROUP BY ALL
),
months AS (
    SELECT site_id, unnest(generate_series(min(month_start), DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY site_id
)
SELECT site_id, month_start, coalesce(n, 0) AS event_count, max_magnitude, coalesce(risk, 0)::DOUBLE AS risk_sum,
       sum(coalesce(risk, 0)) OVER (PARTITION BY site_id ORDER BY month_start ROWS 11 PRECEDING)::DOUBLE
           AS risk_sum_12m
FROM months LEFT JOIN monthly USING (site_id, month_start)
