WITH binned AS (
    SELECT region, round(exact_mag * 10)::INT AS bin
    FROM stored_events WHERE lower(type) = 'earthquake' AND mag BETWEEN -2 AND 10 AND region IS NOT NULL
),
bins AS (SELECT region, bin, count(*) AS event_count FROM binned GROUP BY ALL),
fullest AS (SELECT region, first(bin ORDER BY event_count DESC, bin) AS completeness_bin FROM bins GROUP BY region),
slopes AS (
    SELECT region, completeness_bin,
           CASE WHEN count(*) >= 25 THEN log10(exp(1)) / ((avg(bin) - completeness_bin + 0.5) / 10) END AS b_value
    FROM binned JOIN fullest USING (region) WHERE bin >= completeness_bin GROUP BY region, completeness_bin
)
SELECT region, bin, event_count,
       sum(event_count) OVER (PARTITION BY region ORDER BY bin DESC)::BIGINT AS count_at_least,
       completeness_bin, b_value
FROM bins JOIN slopes USING (region)
