-- The feature table: every auth_events column plus all features, with
-- numeric nulls (and NaN durations) replaced by 0.
WITH {{address_features}}
SELECT line_id, received_at, source, "timestamp", "user", event, status, ip,
  CASE WHEN duration_ms IS NULL OR isnan(duration_ms) THEN 0.0 ELSE duration_ms END AS duration_ms,
  message, label, timestamp_parsed, "date",
  coalesce(hour, 0) AS hour, coalesce(minute, 0) AS minute, coalesce(weekday, 0) AS weekday,
  is_weekend, ip_clean, is_valid_ipv4, count_per_ip, unique_users_per_ip,
  coalesce(events_per_ip_hour, 0) AS events_per_ip_hour,
  coalesce(secs_since_prev_event, 0.0) AS secs_since_prev_event,
  coalesce(secs_to_next_event, 0.0) AS secs_to_next_event,
  coalesce(events_prev_10min, 0) AS events_prev_10min,
  coalesce(events_next_10min, 0) AS events_next_10min,
  is_peak_hour
FROM features
