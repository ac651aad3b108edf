WITH RECURSIVE readings AS MATERIALIZED (
    SELECT id, arrival, delivery_id, received_at, mag, mag::TEXT::DECIMAL(24, 15) AS exact_mag
    FROM deliveries WHERE mag IS NOT NULL
),
notices(id, notice, arrival) AS (
    SELECT id, 1, min(arrival) FROM readings GROUP BY id
    UNION ALL
    SELECT n.id, n.notice + 1, min(later.arrival)
    FROM notices n
    JOIN readings announced ON announced.arrival = n.arrival
    JOIN readings later ON later.id = n.id AND later.arrival > n.arrival
    WHERE abs(later.exact_mag - announced.exact_mag) >= 0.3
    GROUP BY ALL
)
SELECT id, notice, delivery_id, received_at, mag AS magnitude,
       lag(mag) OVER (PARTITION BY id ORDER BY notice) AS previous_magnitude
FROM notices JOIN readings USING (id, arrival)
