SELECT coalesce(s.net, c.net) AS net, coalesce(s.n, 0) AS source_rows, coalesce(c.n, 0) AS copy_rows,
       epoch_ms(s.newest) AS source_updated_at, epoch_ms(c.newest) AS copy_updated_at, s.newest - c.newest AS lag_ms
FROM (SELECT net, count(*) AS n, max(updated) AS newest FROM stored_earthquakes GROUP BY net) s
FULL JOIN (SELECT net, count(*) AS n, max(updated) AS newest FROM raw_earthquakes GROUP BY net) c
    ON s.net IS NOT DISTINCT FROM c.net
