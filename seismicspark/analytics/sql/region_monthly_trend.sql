WITH monthly AS (
    SELECT region, date_trunc('month', event_date)::DATE AS month_start, count(*) AS n, max(mag) AS max_magnitude
    FROM counted_events
    WHERE region IS NOT NULL AND event_date BETWEEN '2000-01-01' AND '2024-01-31'
    GROUP BY ALL
),
months AS (
    SELECT region, unnest(generate_series(min(month_start), DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY region
)
SELECT region, month_start, coalesce(n, 0) AS event_count, max_magnitude,
       sum(coalesce(n, 0)) OVER (PARTITION BY region ORDER BY month_start ROWS 11 PRECEDING)::BIGINT
           AS trailing_12m_count,
       lag(coalesce(n, 0), 12) OVER (PARTITION BY region ORDER BY month_start) AS prior_year_count,
       rank() OVER (PARTITION BY month_start ORDER BY coalesce(n, 0) DESC)::INT AS month_rank
FROM months LEFT JOIN monthly USING (region, month_start)
