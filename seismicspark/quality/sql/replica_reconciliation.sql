WITH pairs AS (
    SELECT coalesce(s.id, c.id) AS id, s.id IS NOT NULL AS in_source, c.id IS NOT NULL AS in_copy,
           list_filter(json_keys(s.cells), lambda name: (s.cells ->> name) IS DISTINCT FROM (c.cells ->> name))
               AS differing
    FROM (SELECT id, to_json(t) AS cells FROM stored_earthquakes t) s
    FULL JOIN (SELECT id, to_json(t) AS cells FROM raw_earthquakes t WHERE id IS NOT NULL) c ON s.id = c.id
)
SELECT id,
       CASE WHEN NOT in_copy THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN min(len(differing)) > 0 THEN 'changed'
            WHEN count(*) > 1 THEN 'duplicated' END AS finding,
       count(*) FILTER (in_copy) AS copy_rows,
       CASE WHEN in_source AND in_copy
            THEN coalesce(array_to_string(list_sort(list_distinct(flatten(list(differing)))), ','), '')
       END AS changed_columns
FROM pairs
GROUP BY id, in_source, in_copy
HAVING finding IS NOT NULL
