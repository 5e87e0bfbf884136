-- Fragment: every line scored by every saved detector.
lines AS ({{feature_table}}),
z AS (
  SELECT line_id, label, folder, sum(coefficient * CASE WHEN term = 'intercept' THEN 1 ELSE (CASE term
      WHEN 'count_per_ip' THEN count_per_ip WHEN 'unique_users_per_ip' THEN unique_users_per_ip
      WHEN 'events_per_ip_hour' THEN events_per_ip_hour WHEN 'is_valid_ipv4' THEN is_valid_ipv4
      WHEN 'hour' THEN hour WHEN 'weekday' THEN weekday WHEN 'is_weekend' THEN is_weekend
      WHEN 'secs_since_prev_event' THEN secs_since_prev_event WHEN 'secs_to_next_event' THEN secs_to_next_event
      WHEN 'events_prev_10min' THEN events_prev_10min WHEN 'events_next_10min' THEN events_next_10min
      ELSE mean END - mean) / CASE WHEN scale = 0 THEN 1 ELSE scale END END) AS z
  FROM lines CROSS JOIN saved_detectors GROUP BY line_id, label, folder
),
scored AS (
  SELECT line_id, label, folder, z, 1 / (1 + exp(-z)) AS score, CAST(1 / (1 + exp(-z)) >= 0.5 AS INTEGER) AS prediction FROM z
)
