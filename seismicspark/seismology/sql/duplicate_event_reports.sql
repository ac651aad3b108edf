SELECT id_a, id_b, gap_ms, round(1000 * km)::BIGINT AS distance_m, magnitude_gap
FROM (
    SELECT a.id AS id_a, b.id AS id_b, abs(a.time - b.time) AS gap_ms, b.mag - a.mag AS magnitude_gap,
           12742.0176 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS km
    FROM stored_events a JOIN stored_events b ON b.time BETWEEN a.time - 16000 AND a.time + 16000
    WHERE a.is_on_globe AND b.is_on_globe AND a.id < b.id AND a.net <> b.net
)
WHERE km <= 100
