SELECT site_id, id, delivery_id, received_at AS alerted_at, mag AS magnitude, round(1000 * km)::BIGINT AS distance_m
FROM (
    SELECT site_id, d.*,
           12742.0176 * asin(least(1, sqrt(
               sin(radians(s.latitude - d.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(d.latitude))
               * sin(radians(s.longitude - d.longitude) / 2) ^ 2))) AS km
    FROM valid_sites s JOIN deliveries d ON d.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE mag >= 4 AND abs(d.latitude) <= 90 AND abs(d.longitude) <= 180
)
WHERE km <= 100
QUALIFY arrival = min(arrival) OVER (PARTITION BY site_id, id)
