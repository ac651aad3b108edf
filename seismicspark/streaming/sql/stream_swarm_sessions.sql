WITH placed AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x, time, mag,
           time - lag(time) OVER (PARTITION BY cell_y, cell_x ORDER BY time) >= 21600000 AS after_pause
    FROM first_deliveries WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT cell_y, cell_x, epoch_ms(min(time)) AS first_time, epoch_ms(max(time)) AS last_time,
       count(*) AS event_count, max(mag) AS max_magnitude
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cell_y, cell_x ORDER BY time) AS run FROM placed)
GROUP BY cell_y, cell_x, run
HAVING count(*) >= 3
