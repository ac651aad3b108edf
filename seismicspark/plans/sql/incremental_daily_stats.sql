WITH earlier AS (SELECT * EXCLUDE (origin) FROM daily_stats WHERE origin = 'stored'),
later AS (SELECT * EXCLUDE (origin) FROM daily_stats WHERE origin = 'after deliveries')
SELECT CASE WHEN e.event_date IS NULL THEN 'insert' WHEN l.event_date IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       unnest(CASE WHEN l.event_date IS NULL THEN e ELSE l END)
FROM earlier e
FULL JOIN later l
    ON e.event_date = l.event_date
    AND e.latitude IS NOT DISTINCT FROM l.latitude
    AND e.longitude IS NOT DISTINCT FROM l.longitude
    AND e.depth IS NOT DISTINCT FROM l.depth
WHERE e IS DISTINCT FROM l
