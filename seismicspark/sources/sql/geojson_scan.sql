SELECT * RENAME (magType AS magtype)
FROM (
    SELECT response_id, position, id, unnest(properties),
           numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS depth
    FROM document_features
)
