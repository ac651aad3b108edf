WITH shocks AS (
    SELECT id, mag, time, latitude, longitude, 10 ^ (0.1238 * mag + 0.983) AS window_km,
           time + floor(86400000 * 10 ^ CASE WHEN mag >= 6.5 THEN 0.032 * mag + 2.7389
                                             ELSE 0.5409 * mag - 0.547 END)::BIGINT AS window_end
    FROM stored_events WHERE is_on_globe AND mag BETWEEN -2 AND 10 AND time IS NOT NULL
),
covered AS (
    SELECT e.id, arg_min(m.id, (-m.mag, m.time, m.id)) AS mainshock_id
    FROM shocks e JOIN shocks m ON e.time > m.time AND e.time <= m.window_end
    WHERE m.mag - e.mag > 0
      AND 12742.0176 * asin(least(1, sqrt(
          sin(radians(m.latitude - e.latitude) / 2) ^ 2
          + cos(radians(m.latitude)) * cos(radians(e.latitude))
          * sin(radians(m.longitude - e.longitude) / 2) ^ 2))) <= m.window_km
    GROUP BY e.id
)
SELECT id, mag AS magnitude, mainshock_id IS NULL AS independent, mainshock_id,
       (SELECT count(*) FROM covered c WHERE c.mainshock_id = shocks.id) AS aftershock_count
FROM shocks LEFT JOIN covered USING (id)
