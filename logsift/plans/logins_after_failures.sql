-- Successful logins with failed ones from the same address in the 600 s before them; re-delivered lines count once.
WITH {{parsed_auth_events}},
kept AS (
  SELECT * FROM addressed WHERE _us IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY source, "timestamp", "user", event, status, ip, duration_ms, message, label ORDER BY line_id) = 1
)
SELECT l.line_id, l."user", l.ip_clean, l.timestamp_parsed, count(*) AS failures,
  count(DISTINCT f."user") AS failed_users, count(*) FILTER (WHERE f."user" = l."user") AS own_failures
FROM kept l JOIN kept f ON f.ip_clean = l.ip_clean AND f.event = 'login_failed' AND f._us >= l._us - 600000000
  AND (f._us < l._us OR (f._us = l._us AND f.line_id < l.line_id))
WHERE l.event = 'login_success'
GROUP BY l.line_id, l."user", l.ip_clean, l.timestamp_parsed
