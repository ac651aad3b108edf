SELECT response_id,
       row_number() OVER (PARTITION BY response_id ORDER BY properties.time DESC NULLS LAST, position)::INT
           AS recency,
       id, properties.mag, properties.time, properties.updated, properties.place,
       numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS depth
FROM document_features
WHERE http_status < 400 AND properties.mag >= 1
QUALIFY recency <= 1000
