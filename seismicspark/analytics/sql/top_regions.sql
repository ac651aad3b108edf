SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INT AS region_rank,
       region, count(*) AS event_count, max(mag) AS max_magnitude
FROM counted_events
WHERE region IS NOT NULL
GROUP BY region
QUALIFY region_rank <= 25
