-- Missing values per log column (NaN counts as missing in floating columns).
SELECT 'line_id' AS column_name, count(*) FILTER (WHERE line_id IS NULL) AS missing FROM auth_events
UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM auth_events
UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM auth_events
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM auth_events
UNION ALL SELECT 'user', count(*) FILTER (WHERE "user" IS NULL) FROM auth_events
UNION ALL SELECT 'event', count(*) FILTER (WHERE event IS NULL) FROM auth_events
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM auth_events
UNION ALL SELECT 'ip', count(*) FILTER (WHERE ip IS NULL) FROM auth_events
UNION ALL SELECT 'duration_ms', count(*) FILTER (WHERE duration_ms IS NULL OR isnan(duration_ms)) FROM auth_events
UNION ALL SELECT 'message', count(*) FILTER (WHERE message IS NULL) FROM auth_events
UNION ALL SELECT 'label', count(*) FILTER (WHERE label IS NULL) FROM auth_events
