-- The smallest line_id of each group of lines equal in every log field.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source, "timestamp", "user", event, status, ip, duration_ms, message, label
    ORDER BY line_id) AS _rn
  FROM auth_events)
WHERE _rn = 1
