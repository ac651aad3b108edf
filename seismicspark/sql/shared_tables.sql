-- Derived tables for the DuckDB statements that the queries are tested against.
WITH
feed_documents AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_type(document, '$.features') = 'ARRAY' THEN document -> '$.features[*]' END AS features
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_responses)
),
document_features AS NOT MATERIALIZED (
    SELECT response_id, fetched_at, request_url, http_status, position::INT AS position,
           feature ->> 'id' AS id,
           CASE WHEN json_type(feature, '$.properties') = 'OBJECT' THEN feature -> 'properties' END AS members,
           json_transform(feature -> 'properties', '{
               "mag": "DOUBLE", "place": "TEXT", "time": "BIGINT", "updated": "BIGINT", "tz": "DOUBLE",
               "url": "TEXT", "detail": "TEXT", "felt": "DOUBLE", "cdi": "DOUBLE", "mmi": "DOUBLE",
               "alert": "TEXT", "status": "TEXT", "tsunami": "INT", "sig": "INT", "net": "TEXT",
               "code": "TEXT", "ids": "TEXT", "sources": "TEXT", "types": "TEXT", "nst": "DOUBLE",
               "dmin": "DOUBLE", "rms": "DOUBLE", "gap": "DOUBLE", "magType": "TEXT", "type": "TEXT",
               "title": "TEXT"}') AS properties,
           (feature -> '$.geometry.coordinates')::DOUBLE[] AS numbers
    FROM (SELECT *, unnest(features) AS feature, unnest(range(len(features))) AS position FROM feed_documents)
),
verdicts AS NOT MATERIALIZED (
    SELECT response_id, fetched_at, request_url,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN features IS NULL THEN 'no_features'
                WHEN with_id < len(features) THEN 'missing_id'
                WHEN with_properties < len(features) THEN 'missing_properties'
                WHEN different_ids < len(features) THEN 'repeated_id'
                ELSE 'ok' END AS verdict,
           CASE WHEN http_status < 400 THEN len(features)::INT END AS feature_count
    FROM feed_documents
    LEFT JOIN (
        SELECT response_id, count(id) AS with_id, count(members) AS with_properties,
               count(DISTINCT id) AS different_ids
        FROM document_features GROUP BY response_id
    ) USING (response_id)
),
loaded_features AS NOT MATERIALIZED (
    SELECT * FROM document_features
    WHERE properties.mag >= 1 AND response_id IN (SELECT response_id FROM verdicts WHERE verdict = 'ok')
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY properties.time DESC NULLS LAST, id) <= 1000
),
-- Features as raw rows. The coordinate text spells numbers as the JVM does.
flat_features AS NOT MATERIALIZED (
    SELECT * EXCLUDE (numbers) RENAME (magType AS magtype),
           '[' || coalesce(array_to_string(list_transform(numbers, lambda n: CASE
               WHEN n IS NULL THEN 'null'
               WHEN n = 0 OR abs(n) >= 1e-3 AND abs(n) < 1e7 THEN n::TEXT
               ELSE regexp_replace(printf('%.14e', n), '(\.\d+?)0*e\+?(-?)0*', '\1E\2') END), ','), '')
               || ']' AS coordinates,
           NULL::TIMESTAMP AS inserted_at
    FROM (
        SELECT 'response' AS origin, fetched_at AS arrived_at, response_id AS arrival_id,
               id, unnest(properties), numbers
        FROM loaded_features
        UNION ALL
        SELECT 'delivery', received_at, delivery_id, id, unnest(properties), geometry.coordinates
        FROM feed_features WHERE id IS NOT NULL AND properties IS NOT NULL
    )
),
batches AS NOT MATERIALIZED (
    SELECT * EXCLUDE (arrived_at, arrival_id) FROM flat_features
    QUALIFY row_number() OVER (PARTITION BY origin, id ORDER BY arrived_at DESC, arrival_id DESC) = 1
),
-- The two raw tables, the two batches, and the stored table after an upsert of either batch.
catalogs AS NOT MATERIALIZED (
    SELECT 'raw' AS origin, * FROM raw_earthquakes
    UNION ALL SELECT 'stored', * FROM stored_earthquakes
    UNION ALL SELECT * FROM batches
    UNION ALL SELECT 'after responses', * EXCLUDE (origin) FROM batches WHERE origin = 'response'
    UNION ALL SELECT 'after responses', * FROM stored_earthquakes
              WHERE id NOT IN (SELECT id FROM batches WHERE origin = 'response')
    UNION ALL SELECT 'after deliveries', * EXCLUDE (origin) FROM batches WHERE origin = 'delivery'
    UNION ALL SELECT 'after deliveries', * FROM stored_earthquakes
              WHERE id NOT IN (SELECT id FROM batches WHERE origin = 'delivery')
),
positioned AS NOT MATERIALIZED (
    SELECT * EXCLUDE (numbers), numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS depth
    FROM (
        SELECT *, list_transform(
            json_extract(CASE WHEN json_valid(coordinates) THEN coordinates END, '$[*]'),
            lambda e: CASE WHEN json_type(e) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN e::DOUBLE + 0.0::DOUBLE END
        ) AS numbers
        FROM catalogs
    )
),
described AS NOT MATERIALIZED (
    SELECT *,
           epoch_ms(time) AS event_time,
           epoch_ms(time)::DATE AS event_date,
           nullif(trim(string_split(place, ',')[-1], ' '), '') AS region,
           mag::TEXT::DECIMAL(24, 15) AS exact_mag,
           (round(mag::TEXT::DECIMAL(24, 15) * sig, 1) * 10)::BIGINT / 10000 AS risk_index,
           latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL AS is_complete,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_on_globe,
           md5(array_to_string(list_transform(
               list_transform([latitude, longitude, depth], lambda n: CASE
                   WHEN n = 0 OR abs(n) >= 1e-3 AND abs(n) < 1e7 THEN n::TEXT
                   ELSE regexp_replace(printf('%.14e', n), '(\.\d+?)0*e\+?(-?)0*', '\1E\2') END),
               lambda t: coalesce(strlen(t) || ':' || t, '-')), '')) AS location_key,
           md5(coalesce(strlen(net) || ':' || net, '-') || coalesce(strlen(code) || ':' || code, '-')) AS source_key
    FROM positioned
),
raw_events AS NOT MATERIALIZED (SELECT * FROM described WHERE origin = 'raw'),
stored_events AS NOT MATERIALIZED (SELECT * FROM described WHERE origin = 'stored'),
counted_events AS NOT MATERIALIZED (SELECT * FROM raw_events WHERE id IS NOT NULL AND mag IS NOT NULL),
valid_sites AS NOT MATERIALIZED (SELECT * FROM building_sites WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
locations AS NOT MATERIALIZED (
    SELECT DISTINCT location_key AS location_id, latitude, longitude, depth FROM raw_events
),
event_sources AS NOT MATERIALIZED (SELECT DISTINCT source_key AS source_id, net, code FROM raw_events),
facts AS NOT MATERIALIZED (
    SELECT id, title, mag AS magnitude, sig AS significance, tsunami AS tsunami_caused, risk_index,
           location_id, source_id, event_time
    FROM counted_events
    LEFT JOIN locations USING (latitude, longitude, depth)
    LEFT JOIN event_sources USING (net, code)
),
daily_stats AS NOT MATERIALIZED (
    SELECT origin, event_date,
           CASE WHEN is_complete THEN e.latitude END AS latitude,
           CASE WHEN is_complete THEN e.longitude END AS longitude,
           CASE WHEN is_complete THEN e.depth END AS depth,
           count(*) AS event_count,
           sign(sum(exact_mag)) * ((floor(abs(sum(exact_mag)) * 2000)::BIGINT + count(*)) // (2 * count(*))) / 1000
               AS avg_magnitude,
           max(mag) AS max_magnitude,
           min(mag) AS min_magnitude,
           sum(sig)::BIGINT AS total_significance,
           sum(tsunami)::BIGINT AS tsunami_events,
           rank() OVER (PARTITION BY origin, event_date ORDER BY count(*) DESC) AS daily_location_rank,
           round(sum(exact_mag), 2)::DOUBLE AS activity_score
    FROM described e
    WHERE id IS NOT NULL AND mag IS NOT NULL AND time IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
-- Valid deliveries, copies once, numbered in order of arrival.
deliveries AS NOT MATERIALIZED (
    SELECT row_number() OVER (ORDER BY received_at, delivery_id) AS arrival,
           delivery_id, received_at, id, unnest(properties),
           geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
           nullif(trim(string_split(properties.place, ',')[-1], ' '), '') AS region
    FROM (SELECT DISTINCT * FROM feed_features WHERE id IS NOT NULL AND properties IS NOT NULL)
),
first_deliveries AS NOT MATERIALIZED (SELECT * FROM deliveries QUALIFY arrival = min(arrival) OVER (PARTITION BY id))
