SELECT row_number() OVER (ORDER BY time DESC NULLS LAST, id)::INT AS recency,
       id, event_time, mag, place, coordinates
FROM stored_events
WHERE mag >= 1
QUALIFY recency <= 1000
