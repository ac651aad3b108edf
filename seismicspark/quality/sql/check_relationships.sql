SELECT id, event_time, 'location_id' AS column_name
FROM counted_events ANTI JOIN stored_events USING (latitude, longitude, depth)
WHERE is_complete
UNION ALL
SELECT id, event_time, 'source_id'
FROM counted_events ANTI JOIN stored_earthquakes USING (net, code)
WHERE net IS NOT NULL AND code IS NOT NULL
