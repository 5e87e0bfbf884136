-- Fragment: auth_events after cleaning (complete log fields, first of each set of copies).
auth_events_clean AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, "timestamp", "user", event, status, ip, duration_ms, message, label
      ORDER BY line_id) AS _rn
    FROM auth_events
    WHERE source IS NOT NULL AND "timestamp" IS NOT NULL AND "user" IS NOT NULL
      AND event IS NOT NULL AND status IS NOT NULL AND ip IS NOT NULL
      AND duration_ms IS NOT NULL AND NOT isnan(duration_ms)
      AND message IS NOT NULL AND label IS NOT NULL)
  WHERE _rn = 1
)
