SELECT property,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' ELSE lower(json_type(value)) END AS json_type,
       list_contains(json_keys(to_json(any_value(properties))), property) AS known,
       count(*) AS feature_count,
       count(DISTINCT response_id) AS response_count,
       min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM (
    SELECT response_id, fetched_at, properties,
           unnest(json_keys(members)) AS property, unnest(members -> '$.*') AS value
    FROM document_features WHERE http_status < 400
)
GROUP BY 1, 2
