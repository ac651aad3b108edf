WITH RECURSIVE times AS (SELECT time FROM stored_earthquakes WHERE mag >= 1 AND time IS NOT NULL),
slices(start_ms, end_ms, splits, event_count) AS (
    SELECT -281474976710656, 281474976710656, 0, count(*) FROM times
    UNION ALL
    SELECT CASE WHEN time < middle THEN start_ms ELSE middle END,
           CASE WHEN time < middle THEN middle ELSE end_ms END,
           splits + 1, count(*)
    FROM (SELECT *, (start_ms + end_ms) // 2 AS middle FROM slices WHERE event_count > 1000 AND splits < 49)
    JOIN times ON time >= start_ms AND time < end_ms
    GROUP BY ALL
)
SELECT * FROM slices WHERE event_count BETWEEN 1 AND 1000 OR splits = 49
