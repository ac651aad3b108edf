WITH RECURSIVE cells AS (
    SELECT least(floor(latitude * 4), 359)::INT AS y, (floor(longitude * 4)::INT + 720) % 1440 - 720 AS x,
           count(id) AS events, count(site_id) AS sites, max(mag) AS mag
    FROM (SELECT * FROM stored_events WHERE is_on_globe UNION ALL BY NAME SELECT * FROM valid_sites)
    GROUP BY ALL
),
busy AS (SELECT *, y * 1440 + x AS cell FROM cells WHERE events >= 5),
links AS (
    SELECT p.cell AS a, q.cell AS b
    FROM busy p JOIN busy q ON abs(p.y - q.y) <= 1 AND abs(p.x - q.x) IN (0, 1, 1439)
),
labels(cell, label) USING KEY (cell) AS (
    SELECT cell, cell FROM busy
    UNION ALL
    SELECT b, min(sender.label)
    FROM labels sender JOIN links ON sender.cell = a JOIN recurring.labels receiver ON receiver.cell = b
    WHERE sender.label < receiver.label
    GROUP BY b
)
SELECT arg_min(y, cell) AS zone_y, arg_min(x, cell) AS zone_x, count(*) AS cell_count,
       sum(events)::BIGINT AS event_count, sum(sites)::BIGINT AS site_count, max(mag) AS max_magnitude
FROM busy JOIN labels USING (cell)
GROUP BY label
