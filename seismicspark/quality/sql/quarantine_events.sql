SELECT id, updated, mag, copies,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN rank() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST) > 1 THEN 'superseded'
            WHEN count(*) OVER (PARTITION BY id, updated) > 1 THEN 'conflict'
            WHEN mag IS NULL OR sig IS NULL OR time IS NULL OR net IS NULL OR code IS NULL OR NOT is_complete
                THEN 'incomplete'
            WHEN NOT is_on_globe OR depth < 0 THEN 'bad_position'
            WHEN mag NOT BETWEEN -2 AND 10 OR sig NOT BETWEEN 0 AND 1000 OR tsunami NOT BETWEEN 0 AND 1
                THEN 'bad_value'
            WHEN event_time > TIMESTAMP '2024-02-01' THEN 'future'
            ELSE 'clean' END AS verdict
FROM (SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL)
