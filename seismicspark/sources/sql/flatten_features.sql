SELECT arrival_id AS delivery_id, * EXCLUDE (origin, arrived_at, arrival_id, inserted_at),
       (coordinates ->> 0)::DOUBLE AS longitude,
       (coordinates ->> 1)::DOUBLE AS latitude,
       (coordinates ->> 2)::DOUBLE AS depth
FROM flat_features
WHERE origin = 'delivery'
