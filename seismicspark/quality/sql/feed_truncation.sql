SELECT response_id, count(*) AS requested, greatest(count(*) - 1000, 0) AS cut_off, count(*) FILTER (is_lost) AS lost,
       epoch_ms(min(time) FILTER (is_lost)) AS first_lost_time, epoch_ms(max(time) FILTER (is_lost)) AS last_lost_time
FROM (
    SELECT response_id, properties.time, id NOT IN (SELECT id FROM catalogs WHERE origin = 'after responses') AS is_lost
    FROM document_features JOIN verdicts USING (response_id)
    WHERE verdict = 'ok' AND properties.mag >= 1
)
GROUP BY response_id
