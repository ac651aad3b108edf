WITH versions AS (
    SELECT response_id, updated, row_number() OVER turns AS turn, lag(updated) OVER turns AS replaced
    FROM (
        SELECT fetched_at, response_id, id, properties.updated FROM loaded_features
        UNION ALL SELECT NULL, NULL, id, updated FROM stored_earthquakes
    )
    WINDOW turns AS (PARTITION BY id ORDER BY fetched_at NULLS FIRST, response_id)
)
SELECT response_id, verdict = 'ok' AS accepted,
       count(turn) AS extracted,
       count(*) FILTER (turn = 1) AS inserted,
       count(*) FILTER (turn > 1) AS overwritten,
       count(*) FILTER (updated < replaced) AS stale
FROM verdicts LEFT JOIN versions USING (response_id)
GROUP BY ALL
