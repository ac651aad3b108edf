SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY risk_index DESC, time DESC NULLS LAST, id)::INT AS event_rank,
       id, mag AS magnitude, risk_index, event_time
FROM stored_events
WHERE region IS NOT NULL AND risk_index IS NOT NULL
QUALIFY event_rank <= 5
