WITH items AS (
    SELECT DISTINCT id, list, trim(unnest(string_split(text, ',')), ' ') AS item
    FROM stored_earthquakes UNPIVOT (text FOR list IN (sources, types))
)
SELECT net, c.item AS contributor, p.item AS product, count(*) AS event_count, count(*) / max(net_events) AS share
FROM (SELECT id, net, count(*) OVER (PARTITION BY net) AS net_events FROM stored_earthquakes) e
LEFT JOIN items c ON c.id = e.id AND c.list = 'sources' AND c.item <> ''
LEFT JOIN items p ON p.id = e.id AND p.list = 'types' AND p.item <> ''
GROUP BY ALL
