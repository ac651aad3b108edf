SELECT zoom,
       (floor(latitude / size) - (latitude = 90)::INT)::INT AS cell_y,
       floor(CASE WHEN longitude = 180 THEN -180 ELSE longitude END / size)::INT AS cell_x,
       count(*) AS event_count, max(mag) AS max_magnitude, avg(depth) AS avg_depth,
       coalesce(sum(risk_index::DECIMAL(18, 4)), 0)::DOUBLE AS risk_sum
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([2, 0.5, 0.125]) AS size FROM counted_events WHERE is_on_globe)
GROUP BY ALL
