SELECT *
FROM (
    SELECT unnest([
               CASE WHEN magnitude NOT BETWEEN -2 AND 10 THEN 'magnitude_range' END,
               CASE WHEN significance NOT BETWEEN 0 AND 1000 THEN 'significance_range' END,
               CASE WHEN tsunami_caused NOT BETWEEN 0 AND 1 THEN 'tsunami_binary' END,
               CASE WHEN event_time > TIMESTAMP '2024-02-01' THEN 'no_future_events' END
           ]) AS check_name,
           id, magnitude, significance, tsunami_caused, event_time
    FROM facts
)
WHERE check_name IS NOT NULL
