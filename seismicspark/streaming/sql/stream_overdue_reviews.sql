SELECT id, net, mag AS magnitude, due_at
FROM (SELECT *, received_at + INTERVAL 24 HOUR AS due_at FROM first_deliveries WHERE lower(status) = 'automatic') f
WHERE due_at < (SELECT max(received_at) FROM deliveries)
  AND NOT EXISTS (
      SELECT 1 FROM deliveries d
      WHERE d.id = f.id AND lower(d.status) IN ('reviewed', 'deleted') AND d.received_at <= f.due_at
  )
