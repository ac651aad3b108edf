WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (coordinates, inserted_at, longitude, latitude, depth))::TEXT,
           [longitude, latitude, depth]::TEXT AS coordinates
    FROM positioned WHERE origin IN ('delivery', 'stored')
),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (origin, id))))),
pairs AS (
    SELECT n.id, n.name, n.value AS sent, o.value AS kept, o.id IS NOT NULL AS is_known,
           o.id IS NOT NULL AND n.value IS DISTINCT FROM o.value AS differs
    FROM cells n LEFT JOIN cells o ON o.origin = 'stored' AND n.id = o.id AND n.name = o.name
    WHERE n.origin = 'delivery'
)
SELECT id,
       CASE WHEN NOT bool_or(is_known) THEN 'insert' WHEN bool_or(differs) THEN 'update' ELSE 'unchanged' END
           AS change,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS changed_columns,
       count(*) FILTER (differs AND sent IS NULL)::INT AS erased,
       count(*) FILTER (name = 'updated' AND try_cast(sent AS BIGINT) < try_cast(kept AS BIGINT)) > 0 AS goes_back
FROM pairs GROUP BY id
