SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY distance_m, id)::INT AS nearness,
       id, distance_m, mag AS magnitude, event_time
FROM (
    SELECT site_id, id, mag, event_time,
           round(1000 * 12742.0176 * asin(least(1, sqrt(
               sin(radians(s.latitude - e.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(e.latitude))
               * sin(radians(s.longitude - e.longitude) / 2) ^ 2))))::BIGINT AS distance_m
    FROM valid_sites s JOIN stored_events e ON is_on_globe AND mag >= 4.5
)
QUALIFY nearness <= 5
