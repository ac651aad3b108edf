WITH RECURSIVE names AS (
    SELECT id, id AS name FROM stored_earthquakes
    UNION
    SELECT * FROM (SELECT id, trim(unnest(string_split(ids, ',')), ' ') AS name FROM stored_earthquakes)
    WHERE name <> ''
),
links AS (SELECT DISTINCT p.id AS a, q.id AS b FROM names p JOIN names q USING (name)),
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM stored_earthquakes
    UNION ALL
    SELECT b, min(sender.label)
    FROM labels sender JOIN links ON sender.id = a JOIN recurring.labels receiver ON receiver.id = b
    WHERE sender.label < receiver.label
    GROUP BY b
)
SELECT id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
       first_value(id) OVER (PARTITION BY label ORDER BY updated DESC NULLS LAST, id) AS preferred_id
FROM stored_earthquakes JOIN labels USING (id)
