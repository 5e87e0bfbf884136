-- Successful logins from an address new to a user who logged in before; re-delivered lines count once.
WITH {{parsed_auth_events}},
logins AS (
  SELECT * FROM addressed WHERE event = 'login_success' AND "user" IS NOT NULL AND ip IS NOT NULL AND _us IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY source, "timestamp", "user", event, status, ip, duration_ms, message, label ORDER BY line_id) = 1
),
numbered AS (
  SELECT *, row_number() OVER own - 1 AS earlier_logins, lag(_us) OVER own AS _before,
    row_number() OVER (PARTITION BY "user", ip_clean ORDER BY _us, line_id) = 1 AS _new
  FROM logins WINDOW own AS (PARTITION BY "user" ORDER BY _us, line_id)
)
SELECT line_id, "user", ip_clean, timestamp_parsed, earlier_logins,
  row_number() OVER (PARTITION BY "user" ORDER BY _us, line_id) - 1 AS known_addresses, (_us - _before) / 1e6 AS secs_since_prev_login
FROM numbered WHERE _new QUALIFY earlier_logins > 0
