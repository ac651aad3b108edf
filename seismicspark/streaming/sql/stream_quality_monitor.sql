SELECT received_at::DATE AS received_date, properties.net,
       count(*) AS deliveries,
       count(*) FILTER (id IS NULL OR properties IS NULL) AS invalid,
       count(*) FILTER (properties.mag IS NULL) AS no_magnitude,
       count(*) FILTER (properties.mag NOT BETWEEN -2 AND 10) AS bad_magnitude,
       count(*) FILTER (properties.sig NOT BETWEEN 0 AND 1000) AS bad_significance,
       count(*) FILTER (properties.tsunami NOT BETWEEN 0 AND 1) AS bad_tsunami,
       count(*) FILTER (abs(numbers[1]) > 180 OR abs(numbers[2]) > 90 OR numbers[3] < 0) AS bad_coordinates,
       count(*) FILTER (epoch_ms(properties.time) > received_at) AS future_events
FROM (SELECT DISTINCT *, geometry.coordinates AS numbers FROM feed_features)
GROUP BY ALL
