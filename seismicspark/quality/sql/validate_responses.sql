SELECT response_id, request_url, verdict, feature_count,
       turn - coalesce(max(turn) FILTER (verdict = 'ok') OVER so_far, 0) AS failures_in_row,
       max(fetched_at) FILTER (verdict = 'ok') OVER so_far AS last_ok_at
FROM (SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at, response_id) AS turn FROM verdicts)
WINDOW so_far AS (PARTITION BY request_url ORDER BY turn)
