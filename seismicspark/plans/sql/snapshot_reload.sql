SELECT * RENAME (magType AS magtype)
FROM (
    SELECT request_url, response_id, id, unnest(properties),
           numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS depth
    FROM document_features
    WHERE response_id IN (
        SELECT last(response_id ORDER BY fetched_at, response_id)
        FROM verdicts WHERE verdict = 'ok' GROUP BY request_url
    )
)
